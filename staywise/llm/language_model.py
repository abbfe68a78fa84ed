"""Log-bilinear language model, trained with noise-contrastive estimation, that scores whole texts.

The model predicts the next word from the two before it, in two steps: first
the word's class, then the word within its class.  The most frequent words
(and the end of a text) are classes of their own; all other frequent words
share classes of about equal weight, and the numbers of words and classes grow
with the corpus.  Both steps are normalised, so the probabilities of all words
after a context sum to 1.  Words too rare to have a vector form the last class
and are told apart by their share of the corpus counts.

All training texts take part: each task trains from the same start on its own
texts, and the results are averaged by how often each word was seen.

Counts are kept by a 64-bit hash of the word.  Frequent words travel to all
tasks; the number of words above a fixed share of the corpus is bounded.  The
counts of all others are joined, where no word can crowd a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staywise.llm.language_id import fold
from staywise.llm.shingles import row_blocks, small_batches, word_hashes
from staywise.llm.tables import read_table, staged

END = np.uint64(2)
#: Words above this share of all tokens are sent to all tasks: at most two million.
FREQUENT = 5e-7
#: Words that are a class of their own.
SINGLE = 384
WIDTH, NOISE, BATCH = 16, 48, 4096
#: Words drawn from the same class for each word to learn.
WORD_NOISE, WORD_BATCH = 3, 16384


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, each followed by one end, and where each text begins."""
    words, bounds = word_hashes(texts)
    return np.insert(words, bounds[1:], END), bounds + np.arange(len(bounds))


def row_sums(rows: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sum of the ``values`` that belong to each of ``size`` rows."""
    places = rows[:, None] * values.shape[1] + np.arange(values.shape[1])
    return np.bincount(places.ravel(), values.ravel(), size * values.shape[1]).reshape(size, -1)


class Vocabulary:
    """Frequent words ranked by count, and their classes, which are ranges of ranks; the last class is any other word."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, total: int, distinct: int):
        order = np.argsort(words)
        ranked = np.argsort(-counts[order], kind="stable")
        self.words = np.append(words[order], ~np.uint64(0))
        self.rank = np.full(len(words) + 1, len(words), np.int32)
        self.rank[ranked] = np.arange(len(words))
        self.counts = np.append(counts[order][ranked], 0)
        self.ahead = np.append(0, self.counts[:-1].cumsum())
        single = min(SINGLE, len(words))
        shared = int(np.ceil((len(words) - single) ** 0.5))
        marks = np.linspace(self.ahead[single], self.ahead[-1], shared, endpoint=False)
        self.first = np.unique(np.concatenate([np.arange(single), np.searchsorted(self.ahead, marks), [len(words)]]))
        self.unit = np.repeat(np.arange(len(self.first), dtype=np.int32), np.diff(np.append(self.first, len(words) + 1)))
        self.total, self.distinct = total, distinct
        self.rest_total, self.rest_distinct = int(total - self.ahead[-1]), distinct - len(words)
        self.frequency = np.append(np.diff(self.ahead[self.first]), max(self.rest_total, 1)).astype(float)

    def find(self, own: np.ndarray) -> np.ndarray:
        """Rank of every token; words that are not frequent share the last one."""
        at = np.searchsorted(self.words[:-1], own)
        return np.where(self.words[at] == own, self.rank[at], self.rank[-1])

    def before(self, units: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The classes of the two words before each one; texts do not reach into each other."""
        start = len(self.frequency)
        out = np.full((len(units), 2), start)
        out[1:, 1], out[2:, 0] = units[:-1], units[:-2]
        out[starts] = start
        second = starts + 1
        out[second[second < len(units)], 0] = start
        return out

    def others(self, ranks: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Words drawn by their counts from the class of each of ``ranks``."""
        low = self.ahead[self.first[self.unit[ranks]]]
        wide = self.ahead[self.first[self.unit[ranks] + 1]] - low
        return np.searchsorted(self.ahead, low + (rng.random((WORD_NOISE, len(ranks))) * wide).astype(np.int64), "right") - 1


class BilinearModel:
    """Vectors of classes as context and as target, a weight per context place, and vectors for the words of a class.

    All are rows of ``values``, so that models are averaged row by row.
    """

    def __init__(self, vocabulary: Vocabulary, seed: int = 9):
        rng, units = np.random.default_rng(seed), len(vocabulary.frequency)
        self.vocabulary = vocabulary
        self.noise = np.maximum(vocabulary.frequency, 1e-9) / np.maximum(vocabulary.frequency, 1e-9).sum()
        self.bias = np.log(self.noise).astype(np.float32)
        self.first_word = 3 * units + 4
        self.values = np.zeros((self.first_word + len(vocabulary.counts) - 1, WIDTH), np.float32)
        self.values[: 2 * units + 1] = rng.normal(0, 0.1, (2 * units + 1, WIDTH))
        self.values[2 * units + 1 : 2 * units + 3] = [[0.5], [1.0]]
        self.values[2 * units + 3 : self.first_word] = rng.normal(0, 0.3, (units + 1, WIDTH))

    def parts(self) -> list[np.ndarray]:
        """Views of the classes as context (the last one stands before a text) and target, the places, the classes before a word, and the words."""
        units = len(self.noise)
        return np.split(self.values, [units + 1, 2 * units + 1, 2 * units + 3, self.first_word])

    def train(self, before: np.ndarray, ranks: np.ndarray, rng: np.random.Generator) -> None:
        """One pass; ``before`` holds the classes of the two words before each one."""
        units = self.vocabulary.unit[ranks]
        self.train_classes(before, units, rng)
        alone = np.diff(np.append(self.vocabulary.first, self.vocabulary.first[-1] + 1)) == 1
        self.train_words(before[~alone[units], 1], ranks[~alone[units]], rng)

    def train_classes(self, before: np.ndarray, units: np.ndarray, rng: np.random.Generator, rate: float = 0.1) -> None:
        learned = context, target, places = self.parts()[:3]
        squares = [np.full_like(x, 1e-4) for x in learned]
        noise_bias = np.log(self.noise * NOISE).astype(np.float32)
        for at in range(0, len(units), BATCH):
            near, wanted = before[at : at + BATCH], units[at : at + BATCH]
            sampled = rng.choice(len(self.noise), NOISE, p=self.noise)
            parts = context[near]
            guess = parts[:, 0] * places[0] + parts[:, 1] * places[1]
            true = 1 / (1 + np.exp((guess * target[wanted]).sum(1) + self.bias[wanted] - noise_bias[wanted]))
            false = -1 / (1 + np.exp(-(guess @ target[sampled].T + self.bias[sampled] - noise_bias[sampled])))
            back = true[:, None] * target[wanted] + false @ target[sampled]
            steps = [
                sum(row_sums(near[:, place], back * places[place], len(context)) for place in (0, 1)),
                row_sums(wanted, true[:, None] * guess, len(target)) + row_sums(sampled, false.T @ guess, len(target)),
                np.stack([(parts[:, place] * back).sum(0) for place in (0, 1)]),
            ]
            for values, step, square in zip(learned, steps, squares, strict=True):
                step = (step / len(wanted) ** 0.5).astype(np.float32)
                square += step**2
                values += rate * step / np.sqrt(square)

    def train_words(self, near: np.ndarray, ranks: np.ndarray, rng: np.random.Generator, rate: float = 0.2) -> None:
        """Tell each word from others of its class by the class of the word before it."""
        context, words = self.parts()[3:]
        squares = np.ones_like(context), np.ones_like(words)
        for at in range(0, len(ranks), WORD_BATCH):
            own, before = ranks[at : at + WORD_BATCH], near[at : at + WORD_BATCH]
            both = np.concatenate([own[None], self.vocabulary.others(own, rng)])
            guess, vectors = context[before], words[both]
            wrong = -1 / (1 + WORD_NOISE * np.exp(-np.einsum("knw,nw->kn", vectors, guess)))
            wrong[0] += 1
            touched, places = np.unique(both, return_inverse=True)
            steps = [
                (np.arange(len(context)), row_sums(before, np.einsum("kn,knw->nw", wrong, vectors), len(context))),
                (touched, row_sums(places.ravel(), (wrong[:, :, None] * guess).reshape(-1, WIDTH), len(touched))),
            ]
            for values, square, (rows, step) in zip((context, words), squares, steps, strict=True):
                square[rows] += step**2
                values[rows] += rate * step / np.sqrt(square[rows])

    def normalisers(self) -> np.ndarray:
        """Logarithm of the sum over all classes, for every pair of preceding classes."""
        context, target, places = self.parts()[:3]
        out = np.zeros((len(context),) * 2, np.float32)
        for first in range(len(context)):
            scores = (context[first] * places[0] + context * places[1]) @ target.T + self.bias
            top = scores.max(1)
            out[first] = top + np.log(np.exp(scores - top[:, None]).sum(1))
        return out

    def scorer(self) -> Scorer:
        """Tables from which every word's probability is read."""
        context, target, places, near, words = self.parts()
        known, first = self.vocabulary, self.vocabulary.first
        shares = np.log(known.counts[:-1] / np.repeat(known.frequency[:-1], np.diff(first))).astype(np.float32)
        within = np.zeros((len(near), len(first)), np.float32)
        if len(words):
            for row, vector in enumerate(near):
                within[row, :-1] = np.log(np.add.reduceat(np.exp(words @ vector + shares), first[:-1]))
        return Scorer(
            (context * places[0]) @ target.T, (context * places[1]) @ target.T + self.bias, self.normalisers(),
            near, np.append(words, np.zeros((1, WIDTH), np.float32), 0), np.append(shares, np.float32(0)), within,
        )


@dataclass(frozen=True)
class Scorer:
    """What either preceding class adds to the score of every class, and how words share their class."""

    first: np.ndarray
    second: np.ndarray
    normalisers: np.ndarray
    near: np.ndarray
    words: np.ndarray
    shares: np.ndarray
    within: np.ndarray

    def log_probability(self, before: np.ndarray, units: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Natural logarithm of each word's probability after the classes of the two ``before`` it."""
        far, close = before.T
        classes = self.first[far, units] + self.second[close, units] - self.normalisers[far, close]
        return classes + np.einsum("nw,nw->n", self.near[close], self.words[ranks]) + self.shares[ranks] - self.within[close, units]


def count_words(training: DataFrame) -> DataFrame:
    """How often each word occurs in ``training``: ``word`` (its hash) and ``n``; the end of a text counts as one."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            names, times = np.unique(tokens(batch.column("text"))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), pa.array(times.astype(np.int64))], ["word", "n"])

    return staged(training.select("text").mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")), "word_counts")


def train_model(training: DataFrame, vocabulary: Vocabulary) -> BilinearModel:
    """Train on all texts of ``training``, one model per task, and average them row by row.

    A task sends the vectors of the words that it has seen, so what is shuffled
    grows with the texts and not with tasks times words.
    """
    shared = training.sparkSession.sparkContext.broadcast(vocabulary)
    columns = [f"v{i}" for i in range(WIDTH)]

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, rng = shared.value, np.random.default_rng(1)
        model, seen = BilinearModel(known), np.zeros(len(known.counts), np.int64)
        for batch in small_batches(batches):
            own, bounds = tokens(batch.column("text"))
            for row, upto in row_blocks(bounds, 300_000):
                ranks = known.find(own[bounds[row] : bounds[upto]])
                model.train(known.before(known.unit[ranks], bounds[row:upto] - bounds[row]), ranks, rng)
                seen += np.bincount(ranks, minlength=len(seen))
        weights = np.append(np.full(model.first_word, seen.sum()), seen[:-1])
        rows = np.flatnonzero(weights)
        for at in range(0, len(rows), 10_000):
            some = rows[at : at + 10_000]
            values = model.values[some] * weights[some, None]
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(weights[some]), *[pa.array(v.astype(np.float32)) for v in values.T]], ["place", "seen", *columns])

    parts = training.select("text").mapInArrow(train, "place bigint, seen bigint, " + ", ".join(f"{c} float" for c in columns))
    rows = parts.groupBy("place").agg(*[(F.sum(c) / F.sum("seen")).cast("float").alias(c) for c in columns]).toPandas()
    model = BilinearModel(vocabulary)
    model.values[rows["place"].to_numpy(np.int64)] = rows[columns].to_numpy(np.float32)
    return model


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score every text of ``docs`` by a model of ``training``.

    Returns the columns of ``docs`` but for ``text``, and ``n_tokens``,
    ``n_known``, ``train_tokens``, ``base_score`` (by word counts alone) and
    ``score``; both scores are log10 probabilities of the whole text.  A null
    or empty text is a single end.  Other columns may have any names and
    values; repeated rows are scored each.
    """
    spark = docs.sparkSession
    counts = count_words(training)
    sums = counts.agg(F.sum("n").alias("total"), F.count("*").alias("distinct")).first()
    total, distinct = sums["total"] or 0, sums["distinct"]
    limit = max(2.0, FREQUENT * total)
    frequent = counts.filter(F.col("n") >= limit).toPandas()
    vocabulary = Vocabulary(frequent["word"].to_numpy(np.int64).view(np.uint64), frequent["n"].to_numpy(np.int64), total, distinct)
    model = train_model(training, vocabulary)
    shared = spark.sparkContext.broadcast((vocabulary, model.scorer()))
    kept = [c for c in docs.columns if c not in ("text", "n_tokens", "n_known", "train_tokens", "base_score", "score")]
    base_rest, own_rest = total + distinct + 1, vocabulary.rest_total + vocabulary.rest_distinct + 1

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, scorer = shared.value
        for batch in small_batches(batches):
            own, bounds = tokens(batch.column("text"))
            found = np.zeros((3, len(batch)))
            rare, rare_sizes = [], []
            for row, upto in row_blocks(bounds, 300_000):
                part, starts = own[bounds[row] : bounds[upto]], bounds[row:upto] - bounds[row]
                ranks = words.find(part)
                units, times = words.unit[ranks], words.counts[ranks]
                known = times > 0
                base = np.where(known, np.log10((times + 1) / base_rest), 0)
                logs = scorer.log_probability(words.before(units, starts), units, ranks) / np.log(10)
                for line, values in enumerate((known, base, logs)):
                    found[line, row:upto] = np.add.reduceat(values.astype(float), starts)
                rare.append(part[~known].view(np.int64))
                rare_sizes.append(np.add.reduceat((~known).astype(np.int64), starts))
            ends = np.concatenate([[0], *rare_sizes]).cumsum().astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(rare) if rare else np.zeros(0, np.int64)))
            columns = [batch.column("own"), pa.array(np.diff(bounds)), pa.array(found[0].astype(np.int64)), pa.array(found[1]), pa.array(found[2]), lists]
            yield pa.RecordBatch.from_arrays(columns, ["own", "n_tokens", "known", "base", "logs", "rare"])

    # The columns of the table travel as one, so that their names cannot clash with those used here.
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("own"), "text")
    schema = T.StructType([whole.schema["own"], *T.StructType.fromDDL("n_tokens bigint, known bigint, base double, logs double, rare array<bigint>").fields])
    scored = staged(whole.mapInArrow(score, schema).withColumn("row", F.monotonically_increasing_id()), "scored")
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts.filter(F.col("n") < limit), "word")
    shares = rare.groupBy("row").agg(F.count("*").alias("found"), F.sum(F.log10(F.col("n") + 1)).alias("gain"))
    missing, gain = F.size("rare"), F.coalesce("gain", F.lit(0.0))
    return scored.join(shares, "row", "left").select(
        "own.*", "n_tokens", (F.col("known") + F.coalesce("found", F.lit(0))).alias("n_known"), F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("base") + gain - missing * float(np.log10(base_rest))).alias("base_score"),
        (F.col("logs") + gain - missing * float(np.log10(own_rest))).alias("score"),
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document; one of seven folds is held out from training."""
    docs = read_table(spark, folder, "documents").select("doc_id", (fold("doc_id", 7) == 2).alias("held_out"), "text")
    return score_texts(docs, docs.filter("not held_out"))
