"""Near-duplicate documents by consistent weighted sampling over TF-IDF shingles.

A document is a set of five-word shingles.  A shingle weighs its number of
occurrences times the mean inverse document frequency of its words, counted
over all documents.  Consistent weighted sampling draws shingles such that two
documents draw the same one with the probability of their weighted Jaccard
similarity; draws are banded, and documents that share a band are compared in
full.  Linked documents form classes.

Exact copies are joined first, so only different texts are compared, and the
documents of a band are first compared with one leader instead of all with all.
Those unlike the leader are grouped anew by this band and the next one
together, then by three.  Similar documents share most bands and
stay together, while the others part quickly.  This finds most of each class.
Where a band still holds several classes, every pair of documents from
different classes is then compared, in blocks that different tasks can take.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.llm.shingles import WORDS_PER_SHINGLE, mixed, row_blocks, shingle_hashes, small_batches, word_hashes
from staywise.llm.tables import read_table, release_shuffles, staged, with_temporary_tables

BANDS, ROWS = 12, 3
#: Comparisons with a leader: by one band, then by two, then by three together.
LEVELS = 3
#: About the most documents, and words of theirs, on one side of a block of comparisons.
BLOCK, BLOCK_WORDS = 1024, 150_000
#: Words in at least this share of all documents have a weight of their own; rarer ones all weigh the most.
COMMON = 0.001
TABLE_BITS = 14


class ShingleWeights:
    """Inverse document frequencies of common words and the random draws of the sampler."""

    def __init__(self, words: np.ndarray, frequency: np.ndarray, seed: int = 4):
        order = np.argsort(words)
        self.words = np.append(words[order], np.uint64(0))
        most = -np.log(COMMON)
        self.idf = np.append(np.clip(-np.log(frequency[order]), 0.5, most), most).astype(np.float32)
        self.rare = np.float32(most)
        rng = np.random.default_rng(seed)
        shape = (BANDS * ROWS, 1 << TABLE_BITS)
        rate, scale, shift = rng.gamma(2, 1, shape), rng.gamma(2, 1, shape), rng.random(shape)
        self.rate, self.inverse, self.shift = (x.astype(np.float32) for x in (rate, 1 / rate, shift))
        self.start = (np.log(scale) - rate + rate * shift).astype(np.float32)
        self.factors = rng.integers(1, 1 << 63, (BANDS * ROWS, 2), np.uint64) | np.uint64(1)

    def weighted(self, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct shingles of each text (sorted), their weights and where each text begins.

        Texts of one to four words have a single shingle of all their words.
        """
        at = np.searchsorted(self.words[:-1], words)
        idf = np.where(self.words[at] == words, self.idf[at], self.rare)
        sizes = np.diff(bounds)
        rows, codes, means = [], [], []
        if len(words) >= WORDS_PER_SHINGLE:
            sums = np.concatenate([[0], np.cumsum(idf, dtype=np.float64)])
            hashes = shingle_hashes(words)
            row = np.repeat(np.arange(len(sizes)), sizes)[: len(hashes)]
            whole = np.arange(len(hashes)) + WORDS_PER_SHINGLE <= bounds[1:][row]
            rows.append(row[whole])
            codes.append(hashes[whole])
            means.append((sums[WORDS_PER_SHINGLE:] - sums[:-WORDS_PER_SHINGLE])[whole] / WORDS_PER_SHINGLE)
        for short in np.flatnonzero((sizes > 0) & (sizes < WORDS_PER_SHINGLE)):
            own = slice(bounds[short], bounds[short + 1])
            rows.append(np.array([short]))
            codes.append(shingle_hashes(words[own], int(sizes[short])))
            means.append(np.array([idf[own].mean()]))
        if not rows:
            return np.zeros(0, np.uint64), np.zeros(0, np.float32), np.zeros(len(sizes) + 1, np.int64)
        level = np.round(np.concatenate(means) * 32).astype(np.uint64)  # fits eight bits
        keys = (np.concatenate(rows).astype(np.uint64) << np.uint64(51)) | (np.concatenate(codes) >> np.uint64(21) << np.uint64(8)) | level
        keys.sort()
        first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
        times = np.diff(np.append(first, len(keys)))
        keys = keys[first]
        weight = times * ((keys & np.uint64(255)).astype(np.float32) / 32)
        starts = np.searchsorted(keys, np.arange(len(sizes) + 1).astype(np.uint64) << np.uint64(51))
        return keys & np.uint64((1 << 51) - 1), weight.astype(np.float32), starts

    def bands(self, shingles: np.ndarray, weight: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """One hash per band for each text with a shingle."""
        begins = starts[:-1][np.diff(starts) > 0]
        size = np.log(weight)
        draws = []
        for j, (spread, name) in enumerate(self.factors):
            place = (shingles * spread) >> np.uint64(64 - TABLE_BITS)
            step = np.floor(size * self.inverse[j][place] + self.shift[j][place])
            rank = (self.start[j][place] - self.rate[j][place] * step).astype(np.float64)
            rank = (np.clip(rank + 32, 0, 63.9) * (1 << 26)).astype(np.uint64) << np.uint64(32)
            own = ((shingles + step.astype(np.int64).view(np.uint64)) * name) >> np.uint64(32)
            draws.append(np.minimum.reduceat(rank | own, begins))
        out = np.zeros((len(begins), BANDS), np.uint64)
        for j, draw in enumerate(draws):
            out[:, j // ROWS] = mixed(out[:, j // ROWS] * np.uint64(31) + draw + np.uint64(j))
        return out


def word_weights(docs: DataFrame) -> ShingleWeights:
    """Document frequencies over all texts, kept for words in at least one of a thousand.

    Such words number at most a thousand times the mean vocabulary of a text.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words, bounds = word_hashes(batch.column("text"))
            found = []
            for row, upto in row_blocks(bounds, 1_000_000):
                own = words[bounds[row] : bounds[upto]]
                rows = np.repeat(np.arange(upto - row), np.diff(bounds[row : upto + 1])).astype(np.uint64)
                found.append(np.unique((own & ~np.uint64(8191)) | rows) & ~np.uint64(8191))
            names, times = np.unique(np.concatenate(found), return_counts=True) if found else (np.zeros(0, np.uint64),) * 2
            names = np.append(names, np.uint64(1))  # the number of texts
            times = np.append(times, int((np.diff(bounds) > 0).sum()))
            yield pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), pa.array(times.astype(np.int64))], ["word", "n"])

    counts = staged(docs.select("text").mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")), "word_counts")
    total = max(counts.filter("word = 1").agg(F.max("n")).first()[0] or 0, 1)
    common = counts.filter((F.col("n") >= max(2.0, COMMON * total)) & (F.col("word") != 1)).toPandas()
    return ShingleWeights(common["word"].to_numpy(np.int64).view(np.uint64), common["n"].to_numpy(float) / total)


def _known(words: np.ndarray) -> np.ndarray:
    return words & ~np.uint64(8191)


def _signatures(docs: DataFrame, weights) -> DataFrame:
    """``doc_id``, a hash of the sequence of words (null without any), their number and the bands of each row."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words, bounds = word_hashes(batch.column("text"))
            content, bands = [None] * len(batch), [None] * len(batch)
            for row, upto in row_blocks(bounds, 150_000):
                own = words[bounds[row] : bounds[upto]]
                inner = bounds[row : upto + 1] - bounds[row]
                shingles, weight, starts = weights.value.weighted(_known(own), inner)
                full = np.flatnonzero(np.diff(inner) > 0)
                if not len(full):
                    continue
                place = np.arange(len(own)) - np.repeat(inner[:-1], np.diff(inner))
                hashes = [np.add.reduceat(mixed(own + mixed(place.astype(np.uint64) + np.uint64(s))), inner[:-1][full]) for s in (7, 1 << 40)]
                for i, a, b, band in zip(full, *hashes, weights.value.bands(shingles, weight, starts).view(np.int64), strict=True):
                    content[row + i] = f"{a:016x}{b:016x}"
                    bands[row + i] = band
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(content, pa.string()), pa.array(np.diff(bounds), pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "content", "n_words", "bands"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(sign, f"doc_id {kind}, content string, n_words bigint, bands array<bigint>")


def _similar(pairs: DataFrame, weights, threshold: float) -> DataFrame:
    """Add the weighted Jaccard similarity of ``text`` and ``leader_text``; keep ``member, leader, similar``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(small_batches(batches), "leader_text"):
            sides = [word_hashes(batch.column(name)) for name in ("text", "leader_text")]
            out = np.zeros(len(batch))
            for row in range(len(batch)):
                sets = []
                for words, bounds in sides:
                    own = _known(words[bounds[row] : bounds[row + 1]])
                    sets.append(weights.value.weighted(own, np.array([0, len(own)]))[:2])
                (a, wa), (b, wb) = sets
                _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
                shared = np.minimum(wa[i], wb[j]).sum(dtype=float)
                out[row] = shared / max(wa.sum(dtype=float) + wb.sum(dtype=float) - shared, 1e-9)
            yield pa.RecordBatch.from_arrays([batch.column("member"), batch.column("leader"), pa.array(out >= threshold)], ["member", "leader", "similar"])

    kind = pairs.schema["member"].dataType.simpleString()
    return pairs.mapInArrow(compare, f"member {kind}, leader {kind}, similar boolean")


def _classes(links: DataFrame) -> DataFrame:
    """Smallest member of each linked class, for every document that has a link (``member, class_id``)."""
    both = staged(links.select("member", "leader").union(links.select("leader", "member")).distinct(), "links")
    labels = staged(both.groupBy("member").agg(F.least(F.min("leader"), F.col("member")).alias("class_id")), "classes")
    while True:
        near = both.join(labels.select(F.col("member").alias("leader"), F.col("class_id").alias("other")), "leader")
        lowest = near.groupBy("member").agg(F.min("other").alias("other"))
        further = labels.select(F.col("member").alias("class_id"), F.col("class_id").alias("jump"))
        updated = staged(
            labels.join(lowest, "member").join(further, "class_id", "left").select(
                "member", F.least("class_id", "other", "jump").alias("class_id"), F.col("class_id").alias("was")
            ),
            "classes",
        )
        labels = updated.select("member", "class_id")
        if updated.filter("class_id < was").isEmpty():
            return labels


def _joined_classes(banded: DataFrame, classes: DataFrame, texts: DataFrame, weights, threshold: float) -> DataFrame | None:
    """Pairs of classes (``member, leader``) with similar documents in a common band; None if no band has two classes.

    In each band, documents outside its largest class are compared with all
    that are not of their own class.  Short documents share larger blocks, as
    each is sent to all blocks of its row or column.
    """

    def compare(cell: pa.Table) -> pa.Table:
        examined, own = cell.column("examined").to_numpy(), cell.column("class_id").combine_chunks().dictionary_encode()
        group = own.indices.to_numpy()
        words, bounds = word_hashes(cell.column("text").combine_chunks())
        keys, weight, starts = weights.value.weighted(_known(words), bounds)
        weight, (names, place) = weight.astype(float), np.unique(keys, return_inverse=True)
        total, mine, found = np.add.reduceat(weight, starts[:-1]), np.zeros(len(names)), set()
        for row in np.flatnonzero(examined):
            part = slice(starts[row], starts[row + 1])
            mine[place[part]] = weight[part]
            shared = np.add.reduceat(np.minimum(mine[place], weight), starts[:-1])
            mine[place[part]] = 0
            alike = (shared >= threshold * (total[row] + total - shared)) & (group != group[row])
            found.update((int(group[row]), int(other)) for other in np.unique(group[alike]))
        sides = np.array(sorted(found), np.int64).reshape(-1, 2).T
        return pa.table({name: own.dictionary.take(pa.array(side)) for name, side in zip(("member", "leader"), sides, strict=True)})

    group = ["band", "key1"]
    sizes = classes.groupBy("class_id").agg(F.count("*").alias("size"))
    of_class = classes.join(sizes, "class_id")
    known = staged(
        banded.join(of_class, "member", "left").select(*group, "member", "n_words", F.coalesce("class_id", "member").alias("class_id"), F.coalesce("size", F.lit(1)).alias("size")),
        "band_members",
    )
    crowds = known.groupBy(*group).agg(
        F.count("*").alias("n"), F.sum("n_words").alias("words"), F.max(F.struct("size", "class_id")).alias("largest"), F.min("class_id").alias("least"), F.max("class_id").alias("most"),
        F.bit_xor(F.xxhash64("member")).alias("members"),
    )
    # The leader has met everyone, so two are done; bands with the same members need one look.
    crowds = staged(crowds.filter("n > 2 and least < most").dropDuplicates(["n", "members"]).select(*group, "n", "words", F.col("largest.class_id").alias("main")), "crowds")
    if crowds.isEmpty():
        return None
    mixed_bands = staged(known.join(crowds, group).select(*group, "member", "class_id", "n_words", "n", "words", (F.col("class_id") != F.col("main")).alias("outside")), "mixed_bands")
    outside = staged(mixed_bands.filter("outside").groupBy(*group).agg(F.count("*").alias("n_outside"), F.sum("n_words").alias("words_outside")), "outside")

    def sides(n: str, words: str) -> Column:
        return F.ceil(F.greatest(F.col(n) / BLOCK, F.col(words) / BLOCK_WORDS))

    blocks = mixed_bands.join(outside, group).withColumns({"down": sides("n_outside", "words_outside"), "across": sides("n", "words")})
    down, across = (F.pmod(F.xxhash64("member"), F.col(side)) for side in ("down", "across"))
    every = F.transform(F.sequence(F.lit(0).cast("bigint"), F.col("down") - 1), lambda i: F.struct(i.alias("i"), across.alias("j"), (F.col("outside") & (F.col("across") * F.col("down") == 1)).alias("examined")))
    only = F.transform(F.sequence(F.lit(0).cast("bigint"), F.col("across") - 1), lambda j: F.struct(down.alias("i"), j.alias("j"), F.lit(True).alias("examined")))
    cells = F.when(F.col("outside") & (F.col("across") * F.col("down") > 1), F.concat(every, only)).otherwise(every)
    dealt = staged(blocks.select(*group, "member", "class_id", F.inline(cells)), "blocks")
    kind = classes.schema["member"].dataType.simpleString()
    return (
        dealt.join(texts.withColumnRenamed("doc_id", "member"), "member")
        .select(*group, "i", "j", "class_id", "examined", "text")
        .groupBy(*group, "i", "j")
        .applyInArrow(compare, f"member {kind}, leader {kind}")
    )


@with_temporary_tables
def near_duplicate_classes(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Class of every document: ``doc_id, class_id, n_in_class``, one row per input row.

    ``class_id`` is the smallest id of the class.  Texts without a word are
    not compared; each is a class of its own.  Rows that repeat an id stay
    repeated.  ``doc_id`` must not be null for a row to be compared.
    """
    spark = docs.sparkSession
    weights = spark.sparkContext.broadcast(word_weights(docs))
    signed = staged(_signatures(docs, weights), "signatures")
    usable = signed.filter(F.col("content").isNotNull() & F.col("doc_id").isNotNull())
    texts = staged(usable.groupBy("content").agg(F.min("doc_id").alias("member"), F.first("n_words").alias("n_words"), F.first("bands").alias("bands")), "distinct_texts")
    waiting = texts.select("member", "n_words", "bands", F.posexplode("bands").alias("band", "key1"))
    for level in range(2, LEVELS + 1):
        waiting = waiting.withColumn(f"key{level}", F.xxhash64(f"key{level - 1}", F.get("bands", (F.col("band") + level - 1) % BANDS)))
    banded = waiting.select("member", "n_words", "band", "key1")
    waiting, compared, links = waiting.drop("bands", "n_words"), None, []
    for level in range(1, LEVELS + 1):
        group = ["band", f"key{level}"]
        leaders = waiting.groupBy(*group).agg(F.min("member").alias("leader"), F.count("*").alias("n")).filter("n > 1").drop("n")
        led = staged(waiting.join(staged(leaders, "leaders"), group).filter("member != leader").drop(f"key{level}"), "led")
        if led.isEmpty():
            break
        if compared is None:
            wanted = staged(led.select(F.explode(F.array("member", "leader")).alias("doc_id")).distinct(), "wanted")
            compared = staged(docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "compared_texts")
        joined = led.select("member", "leader").distinct().join(compared.withColumnsRenamed({"doc_id": "member"}), "member").join(
            compared.withColumnsRenamed({"doc_id": "leader", "text": "leader_text"}), "leader"
        )
        judged = staged(_similar(joined, weights, threshold), "judged")
        links.append(judged.filter("similar").select("member", "leader"))
        waiting = led.join(judged.filter("not similar"), ["member", "leader"]).drop("leader", "similar")
        release_shuffles(spark)
    classed = texts.select("content", "member", F.col("member").alias("class_id"))
    if compared is not None:
        every = links[0]
        for more in links[1:]:
            every = every.union(more)
        merged = _classes(every)
        shared = banded.join(compared.select(F.col("doc_id").alias("member")), "member", "left_semi")
        joined = _joined_classes(shared, merged, compared, weights, threshold)
        classed = texts.select("content", "member").join(merged, "member", "left").select("content", F.coalesce("class_id", "member").alias("class_id"))
        if joined is not None:
            further = _classes(joined).select(F.col("member").alias("class_id"), F.col("class_id").alias("merged"))
            classed = classed.join(further, "class_id", "left").select("content", F.coalesce("merged", "class_id").alias("class_id"))
    classed = classed.select("content", "class_id")
    whole = signed.select("doc_id", "content").join(staged(classed, "text_classes"), "content", "left")
    result = staged(whole.select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id")), "documents")
    sizes = staged(result.groupBy("class_id").agg(F.count("*").alias("n_in_class")).filter("n_in_class > 1"), "sizes")
    return result.join(sizes, "class_id", "left").select("doc_id", "class_id", F.coalesce("n_in_class", F.lit(1).cast("long")).alias("n_in_class"))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every document of the corpus."""
    return near_duplicate_classes(read_table(spark, folder, "documents"))
