"""Language identification with interpolated Kneser-Ney character models.

Each language has a model over letters and word gaps, up to four characters
long.  All models share sorted arrays of packed character sequences, with one
column of log-probabilities per language, so one binary search per character
serves every language.  A text gets the language whose model has the lowest
cross-entropy per character, and is rejected where even that is far above what
texts of the language show.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staywise.llm.shingles import small_batches
from staywise.llm.tables import read_table, staged

ORDER = 4
BITS = 16
BLOCK = 400_000
UNKNOWN_LANGUAGE = "und"


@lru_cache(maxsize=1)
def _letter_codes() -> np.ndarray:
    """Code of every character: letters keep their number (16 bits), all others become 1, a word gap."""
    codes = np.fromiter((i if chr(i).isalpha() else 1 for i in range(sys.maxunicode + 1)), np.uint32)
    return np.where(codes > 0xFFFF, codes % 0xFFF1 + 2, codes).astype(np.uint64)


def sequences(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed sequences of ``ORDER`` characters, the row of each, and which texts hold a letter.

    Every text starts after a word gap, runs of gaps count as one, and each
    character appears once as the last of a sequence.
    """
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = _letter_codes()[points]
    rows = np.repeat(np.arange(len(texts)), lengths)
    first = np.zeros(len(codes), bool)
    first[(np.cumsum(lengths) - lengths)[lengths > 0]] = True
    before = np.concatenate([np.ones(1, np.uint64), codes[:-1]]) if len(codes) else codes
    before[first] = 1
    keep = (codes != 1) | (before != 1)
    codes, rows = codes[keep], rows[keep]
    packed = codes.copy()
    for back in range(1, ORDER):
        earlier = np.ones_like(codes)
        earlier[back:] = np.where(rows[back:] == rows[:-back], codes[:-back], 1)
        packed |= earlier << np.uint64(BITS * back)
    letters = np.bincount(rows[codes != 1], minlength=len(texts)) > 0
    return packed, rows, letters


def _suffix(keys: np.ndarray, size: int) -> np.ndarray:
    return keys & np.uint64((1 << (BITS * size)) - 1) if size < ORDER else keys


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


@dataclass
class LanguageModels:
    """Sorted sequences by length, their log-probabilities and the weight left to shorter ones."""

    languages: list[str]
    keys: list[np.ndarray]
    scores: list[np.ndarray]
    contexts: list[np.ndarray]
    rest: list[np.ndarray]
    typical: np.ndarray
    spread: np.ndarray
    usual_length: float = 400.0

    @classmethod
    def fit(cls, languages: list[str], language: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> "LanguageModels":
        """From the count of every packed sequence in every language."""
        n = len(languages)
        table = np.unique(keys)
        full = np.zeros((len(table), n))
        np.add.at(full, (np.searchsorted(table, keys), language), counts)
        levels = [(table, full)]
        for size in range(ORDER - 1, 0, -1):  # shorter sequences count the characters seen before them
            longer, have = levels[0]
            short = np.unique(_suffix(longer, size))
            seen = np.zeros((len(short), n))
            np.add.at(seen, np.searchsorted(short, _suffix(longer, size)), (have > 0).astype(float))
            levels.insert(0, (short, seen))
        model = cls(languages, [], [], [], [], np.zeros(n), np.ones(n))
        characters = len(levels[0][0]) + 1
        for size, (table, have) in enumerate(levels, 1):
            once, twice = (have == 1).sum(0), (have == 2).sum(0)
            discount = np.clip(once / np.maximum(once + 2 * twice, 1), 0.1, 0.95)
            context = table >> np.uint64(BITS)
            contexts, of = np.unique(context, return_inverse=True)
            total, kinds = np.zeros((len(contexts), n)), np.zeros((len(contexts), n))
            np.add.at(total, of, have)
            np.add.at(kinds, of, (have > 0).astype(float))
            rest = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
            shorter = np.exp(model.look_up(_suffix(table, size - 1), size - 1)) if size > 1 else 1 / characters
            own = np.maximum(have - discount, 0) / np.maximum(total, 1)[of]
            model.keys.append(table)
            model.scores.append(np.log(own + rest[of] * shorter))
            model.contexts.append(contexts)
            model.rest.append(np.log(rest))
        model.scores = [s.astype(np.float32) for s in model.scores]
        model.rest = [r.astype(np.float32) for r in model.rest]
        model.unseen = float(-np.log(characters))
        return model

    unseen: float = -8.0

    def look_up(self, keys: np.ndarray, size: int) -> np.ndarray:
        """Log-probability of the last character of each sequence, by language."""
        if size == 0:
            return np.full((len(keys), len(self.languages)), self.unseen, np.float32)
        at, known = _find(self.keys[size - 1], keys)
        out = self.scores[size - 1][at]
        missing = np.flatnonzero(~known)
        if len(missing):
            rare = keys[missing]
            shorter = self.look_up(_suffix(rare, size - 1) if size > 1 else rare, size - 1)
            context, there = _find(self.contexts[size - 1], rare >> np.uint64(BITS))
            out[missing] = shorter + np.where(there[:, None], self.rest[size - 1][context], 0)
        return out

    def entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Cross-entropy per character by text and language, characters by text, and whether it has a letter."""
        total, size = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        letters = np.zeros(len(texts), bool)
        for rows, part in _blocks(texts):
            packed, of, has = sequences(part)
            letters[rows] |= has
            if len(packed):
                starts = np.flatnonzero(np.diff(of, prepend=-1))
                sums = np.add.reduceat(self.look_up(packed, ORDER), starts, axis=0, dtype=np.float64)
                np.add.at(total, rows[of[starts]], sums)
                np.add.at(size, rows[of], 1)
        return -total / np.maximum(size, 1)[:, None], size, letters

    def predict(self, texts: list[str], tolerance: float) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, confidence from 0 to 1, and whether the text is rejected."""
        if not self.languages:
            return [UNKNOWN_LANGUAGE] * len(texts), np.zeros(len(texts)), np.ones(len(texts), bool)
        entropy, size, letters = self.entropies(texts)
        best = entropy.argmin(1)
        odds = np.exp((entropy.min(1, keepdims=True) - entropy) * np.minimum(size, 100)[:, None])
        lowest = entropy[np.arange(len(texts)), best] if len(texts) else size
        certainty = np.sqrt(np.minimum(size, self.usual_length) / self.usual_length)
        strange = (lowest - self.typical[best]) * certainty > tolerance * self.spread[best]
        names = [self.languages[b] if has else UNKNOWN_LANGUAGE for b, has in zip(best, letters, strict=True)]
        return names, np.where(letters, 1 / odds.sum(1), 0.0), strange | ~letters


def _blocks(texts: list[str]) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Row numbers and texts in blocks of bounded length; a longer text comes in several parts."""
    rows: list[int] = []
    part: list[str] = []
    held = 0
    for row, text in enumerate(texts):
        for start in range(0, len(text), BLOCK):
            piece = text[start : start + BLOCK]
            if held + len(piece) > BLOCK and part:
                yield np.array(rows), part
                rows, part, held = [], [], 0
            rows.append(row)
            part.append(piece)
            held += len(piece)
    if part:
        yield np.array(rows), part


def _texts(batch: pa.RecordBatch) -> list[str]:
    return [(t or "").lower() for t in batch.column("text").to_pylist()]


def learn_languages(labelled: DataFrame, characters_per_language: int = 2_000_000) -> LanguageModels:
    """Models of all languages in ``labelled`` (columns ``text`` and ``lang``).

    Each language is learned from whole texts chosen by a hash of the text, of
    about ``characters_per_language`` in total, or all it has.  A fifth of
    them is kept back to see which cross-entropy is usual.  Without any
    labelled text there are no languages, and every text is rejected.
    """
    mark = F.pmod(F.xxhash64("text", F.lit(11)), F.lit(1_000_000))
    known = labelled.select("lang", "text", F.length("text").alias("size"), mark.alias("mark")).dropna()
    sizes = staged(known.groupBy("lang").agg(F.sum("size").alias("total")), "language_sizes")
    share = F.lit(float(characters_per_language)) / F.greatest("total", F.lit(1)) * 1_000_000
    sample = staged(
        known.join(sizes.select("lang", share.alias("share")), "lang")
        .filter(F.col("mark") <= F.col("share"))
        .select("lang", "text", (F.pmod(F.xxhash64("text", F.lit(12)), F.lit(5)) == 0).alias("kept_back")),
        "language_sample",
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts, langs = _texts(batch), np.array(batch.column("lang").to_pylist(), object)
            for rows, part in _blocks(texts):
                packed, of, _ = sequences(part)
                frame = pd.DataFrame({"lang": langs[rows[of]], "key": packed.view(np.int64)})
                counted = frame.groupby(["lang", "key"]).size().reset_index(name="n")
                yield pa.RecordBatch.from_pandas(counted, preserve_index=False)

    schema = "lang string, key bigint, n bigint"
    counts = (
        sample.filter(~F.col("kept_back")).mapInArrow(count, schema).groupBy("lang", "key").agg(F.sum("n").alias("n"))
    ).toPandas()
    if counts.empty:
        counts = sample.mapInArrow(count, schema).groupBy("lang", "key").agg(F.sum("n").alias("n")).toPandas()
    if counts.empty:
        return LanguageModels([], [], [], [], [], np.zeros(0), np.zeros(0))
    languages = sorted(counts["lang"].unique())
    numbers = counts["lang"].map({name: i for i, name in enumerate(languages)}).to_numpy(np.int64)
    models = LanguageModels.fit(languages, numbers, counts["key"].to_numpy(np.int64).view(np.uint64), counts["n"].to_numpy())

    def usual(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            entropy, size, _ = models.entropies(_texts(batch))
            own = np.array([languages.index(x) if x in languages else -1 for x in batch.column("lang").to_pylist()])
            ok = np.flatnonzero((own >= 0) & (size >= 50))
            yield pa.RecordBatch.from_arrays([pa.array(own[ok], pa.int64()), pa.array(entropy[ok, own[ok]], pa.float64())], ["own", "entropy"])

    found = sample.filter("kept_back").mapInArrow(usual, "own bigint, entropy double").groupBy("own").agg(
        F.percentile_approx("entropy", 0.5).alias("typical"), F.stddev_pop("entropy").alias("spread")
    )
    models.typical[:] = np.inf  # a language with nothing kept back rejects no text
    for row in found.collect():
        models.typical[row["own"]] = row["typical"]
        models.spread[row["own"]] = max(row["spread"], 0.02)
    return models


def identify_languages(docs: DataFrame, models: LanguageModels, tolerance: float = 20.0) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``rejected`` to every row; only ``text`` is looked at.

    Texts that are null or have no letter get ``und``, score 0, and are
    rejected.  Others always get a known language; they are rejected if their
    cross-entropy exceeds the usual one by ``tolerance`` standard deviations
    (short texts are given more room).  Columns of the same names are replaced.
    """
    added = ["lang_pred", "score", "rejected"]
    docs = docs.drop(*added)
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            names, score, rejected = shared.value.predict(_texts(batch), tolerance)
            columns = [pa.array(names, pa.string()), pa.array(score, pa.float64()), pa.array(rejected, pa.bool_())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, *added])

    schema = T.StructType([*docs.schema.fields]).add("lang_pred", "string").add("score", "double").add("rejected", "boolean")
    return docs.mapInArrow(run, schema)


def fold(column: str, folds: int) -> Column:
    """A fixed fold of each row, from the decimal text of its id."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit(""))) % folds


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; one of three folds is never learned from."""
    docs = read_table(spark, folder, "documents")
    models = learn_languages(docs.filter(fold("doc_id", 3) != 1))
    held_out = docs.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "text")
    return identify_languages(held_out, models).drop("text")
