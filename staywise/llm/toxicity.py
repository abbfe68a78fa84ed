"""Toxicity of whole texts: boosted trees over a few dense features, with calibrated scores.

The lexicon is learned: words that labelled toxic texts use far more often than
others, each with the strength of that evidence.  A text is then described by
how densely it uses the lexicon, how close those words stand to words that
address the reader, and by its capitals, exclamation marks and words in which
digits or symbols stand for letters.  Gradient-boosted trees rank texts by these
features, and isotonic regression on labelled texts that the trees have not
seen turns the ranks into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.llm.language_id import fold
from staywise.llm.shingles import small_batches, word_hashes
from staywise.llm.tables import read_table, staged

#: Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = (
    "you your yours yourself u ur du dich dir dein deine deinen deiner ihr euch euer tu te toi ton ta tes vous votre vos "
    "tú ti contigo tuyo tuya tus usted ustedes vosotros vuestro vuestra"
).split()
FEATURES = (
    "lexicon_density", "lexicon_words", "strongest", "near_reader", "capitals", "exclamations", "punctuation", "disguised", "length",
)
#: Words between an insult and the word that addresses the reader.
NEAR = 6
#: A lexicon word occurs in at least this share of toxic texts, so the lexicon has at most their mean vocabulary over it.
LEAST_SHARE = 0.005

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_CAPITAL = np.zeros(256, bool)
_CAPITAL[65:91] = True
#: Characters that stand for letters in disguised words, and those letters.
DISGUISES, DISGUISED = b"013457@$!*", b"oieastasia"
_TO_LETTER = np.arange(256, dtype=np.uint8)
_TO_LETTER[np.frombuffer(DISGUISES, np.uint8)] = np.frombuffer(DISGUISED, np.uint8)


def letters_only(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts with disguised letters put back and all else but letters blanked, and which bytes were disguised.

    A disguise stands between two letters of the same text.
    """
    letter = np.concatenate([[False], _LETTER[data], [False]])
    disguised = ~letter[1:-1] & (_TO_LETTER[data] != data) & letter[:-2] & letter[2:]
    inner = ends[(ends > 0) & (ends < len(data))]
    disguised[inner] = disguised[inner - 1] = False
    return np.where(letter[1:-1], data, np.where(disguised, _TO_LETTER[data], 32)).astype(np.uint8), disguised


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of ``texts`` in a row, and where each text begins and the last one ends."""
    texts = texts.cast(pa.large_string()).fill_null("")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    return data, ends - ends[0]


def _texts_of(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data)]).view(pa.large_string())


def words_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, made of letters alone, and where each text's words begin."""
    data, ends = _bytes_of(texts)
    return word_hashes(_texts_of(letters_only(data, ends)[0], ends))


def _share(marks: np.ndarray, ends: np.ndarray, of: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(marks)])
    return (total[ends[1:]] - total[ends[:-1]]) / np.maximum(of, 1)


class Lexicon:
    """Word hashes, in order, with the evidence of each for toxicity."""

    def __init__(self, words: np.ndarray, evidence: np.ndarray):
        order = np.argsort(words)
        self.words, self.evidence = np.append(words[order], ~np.uint64(0)), np.append(evidence[order], 0.0)
        self.readers = np.sort(word_hashes(pa.array(SECOND_PERSON))[0])

    def features(self, texts: pa.Array) -> np.ndarray:
        """One line for each of ``FEATURES`` with a value for every text; without letters only signs count."""
        data, ends = _bytes_of(texts)
        plain, disguised = letters_only(data, ends)
        words, bounds = word_hashes(_texts_of(plain, ends))
        at = np.searchsorted(self.words[:-1], words)
        evidence = np.where(self.words[at] == words, self.evidence[at], 0.0)
        found, sizes = evidence > 0, np.diff(bounds)
        reader = np.flatnonzero(np.isin(words, self.readers))
        hits, of_text = np.flatnonzero(found), np.repeat(np.arange(len(sizes)), sizes)
        near = np.zeros(len(words), bool)
        if len(reader) and len(hits):
            after = np.searchsorted(reader, hits)
            for other in (reader[np.minimum(after, len(reader) - 1)], reader[np.maximum(after - 1, 0)]):
                near[hits] |= (np.abs(other - hits) <= NEAR) & (of_text[other] == of_text[hits])
        strongest = np.zeros(len(sizes))
        np.maximum.at(strongest, of_text[hits], evidence[hits])
        n_bytes = np.diff(ends)
        return np.stack([
            _share(evidence, bounds, sizes), _share(found, bounds, 1), strongest, _share(near, bounds, 1), _share(_CAPITAL[data], ends, n_bytes),
            _share(data == 33, ends, sizes), _share(np.isin(data, np.frombuffer(b".,;:?-", np.uint8)), ends, sizes), _share(disguised, ends, sizes), np.log1p(sizes),
        ])


def learn_lexicon(labelled: DataFrame, most_common: float = 0.1) -> Lexicon:
    """Words whose share among toxic texts (``toxic`` 1) is at least ten times that among others (``most_common``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words, bounds = words_of(batch.column("text"))
            toxic = np.repeat(batch.column("toxic").to_numpy(zero_copy_only=False) == 1, np.diff(bounds))
            rows = np.repeat(np.arange(len(batch)), np.diff(bounds))
            order = np.lexsort((words, rows))
            first = order[np.flatnonzero((np.diff(words[order], prepend=np.uint64(0)) != 0) | (np.diff(rows[order], prepend=-1) != 0))]
            names, place = np.unique(words[first], return_inverse=True)
            counts = [np.bincount(place, marks, len(names)).astype(np.int64) for marks in (toxic[first], ~toxic[first])]
            yield pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), *map(pa.array, counts)], ["word", "n_toxic", "n_other"])

    sizes = labelled.agg(F.count(F.when(F.col("toxic") == 1, 1)).alias("toxic"), F.count(F.when(F.col("toxic") == 0, 1)).alias("other")).first()
    counts = labelled.select("text", "toxic").mapInArrow(count, "word bigint, n_toxic bigint, n_other bigint").groupBy("word").agg(F.sum("n_toxic").alias("n_toxic"), F.sum("n_other").alias("n_other"))
    toxic, other = max(sizes["toxic"], 1), max(sizes["other"], 1)
    ratio = (F.col("n_toxic") / toxic) / ((F.col("n_other") + 0.5) / other)
    chosen = counts.filter((F.col("n_toxic") >= max(4.0, LEAST_SHARE * toxic)) & (F.col("n_other") / other <= most_common * F.col("n_toxic") / toxic))
    rows = chosen.select("word", F.log(ratio).alias("evidence")).toPandas()
    return Lexicon(rows["word"].to_numpy(np.int64).view(np.uint64), np.maximum(rows["evidence"].to_numpy(float), 0.1))


def with_features(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``docs`` without ``text`` but with ``features``, a vector of ``FEATURES``."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)
    kept = [c for c in docs.columns if c not in ("text", "features", *FEATURES)]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            values = shared.value.features(batch.column("text"))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *map(pa.array, values)], [*kept, *FEATURES])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name in kept]
    described = docs.select(*kept, "text").mapInArrow(describe, ", ".join([*fields, *(f"{name} double" for name in FEATURES)]))
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(described).drop(*FEATURES)


def score_toxicity(docs: DataFrame, labelled: DataFrame, rounds: int = 20, depth: int = 3) -> DataFrame:
    """Add ``score``, the probability that a text is toxic, learned from ``labelled`` (``text``, ``toxic`` 0 or 1).

    The other columns of ``docs`` but ``text`` are kept.  One in four labelled
    texts, chosen by a hash, calibrates the trees instead of training them; all
    do if that part lacks one of the labels.  Missing and empty texts are scored
    like any other.  Where only one label is known, every score is that label;
    without labels every score is 0.  Rows without a label teach nothing.
    """
    kept = [c for c in docs.columns if c not in ("text", "score", "features", "probability", *FEATURES)]
    part = F.pmod(F.xxhash64(F.coalesce("text", F.lit(""))), F.lit(4)) == 0
    known = staged(labelled.select("text", F.col("toxic").cast("int").alias("toxic"), part.alias("calibrates")).filter("toxic in (0, 1)"), "labelled_texts")
    rate = known.agg(F.avg("toxic")).first()[0] or 0.0
    if rate in (0.0, 1.0):
        return docs.select(*kept, F.lit(float(rate)).alias("score"))
    lexicon = learn_lexicon(known.filter("not calibrates"))
    described = staged(with_features(known, lexicon), "labelled_features")
    trees = GBTClassifier(labelCol="toxic", maxIter=rounds, maxDepth=depth, stepSize=0.2, seed=3).fit(described.filter("not calibrates"))

    def ranked(df: DataFrame) -> DataFrame:
        return trees.transform(df).withColumn("rank", vector_to_array("probability")[1]).drop("rawPrediction", "probability", "prediction")

    unseen = described.filter("calibrates")
    both = unseen.agg(F.countDistinct("toxic")).first()[0] == 2
    calibrated = IsotonicRegression(featuresCol="rank", labelCol="toxic").fit(ranked(unseen if both else described))
    scored = calibrated.setPredictionCol("score").transform(ranked(with_features(docs.select(*kept, "text"), lexicon)))
    return scored.select(*kept, "score")


def labelled_documents(docs: DataFrame, labels: DataFrame, max_rows: int = 200_000) -> DataFrame:
    """``text`` and ``toxic`` of labelled documents: about ``max_rows`` of them at most, chosen by a hash of the id.

    The bound lets the labels travel to the documents, so that no text is shuffled.
    """
    known = labels.select("doc_id", "toxic").dropna()
    share = min(1.0, max_rows / max(known.count(), 1))
    sample = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    return docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "toxic")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out from training."""
    docs = read_table(spark, folder, "documents").select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "text")
    labels = read_table(spark, folder, "labels").filter(fold("doc_id", 3) != 1)
    return score_toxicity(docs, labelled_documents(docs, labels)).withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
