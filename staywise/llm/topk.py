"""Exact search for the vectors with the highest inner products, pruned by segment statistics.

Every vector is cut into equal segments, each described by its mean and its
deviation.  Two vectors' inner product is at most the sum over segments of
``length * (mean * mean + deviation * deviation)``, which bounds their distance
from below.  Coarse segments rule out most candidates, finer ones most of the
rest, and only the survivors are compared in full, in whole numbers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from staywise.llm.tables import read_table, staged

RESOLUTIONS = (4, 16)
QUERY_BLOCK = 512


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of ``segments`` segments, scaled so that a plain product gives the bound."""
    parts = np.array_split(vectors, min(segments, vectors.shape[1]), axis=1)
    out = []
    for part in parts:
        scale = math.sqrt(part.shape[1])
        out += [part.mean(1) * scale, part.std(1) * scale]
    return np.stack(out, 1)


def best_matches(queries, query_ids, vectors, ids, k: int):
    """The ``k`` best rows of ``vectors`` for each query: rows of query number, vector number and score."""
    found = [np.zeros((0, 3), np.int64)]
    real, own = queries.astype(float), vectors.astype(float)
    levels = [(segment_statistics(real, s), segment_statistics(own, s)) for s in RESOLUTIONS]
    slack = 1e-9 * (np.linalg.norm(real, axis=1).max() * np.linalg.norm(own, axis=1).max() + 1)
    for start in range(0, len(queries), QUERY_BLOCK):
        part = slice(start, start + QUERY_BLOCK)
        bound = levels[0][0][part] @ levels[0][1].T
        bound[query_ids[part][:, None] == ids[None, :]] = -np.inf
        for row in range(len(bound)):
            q = start + row
            near = np.argpartition(-bound[row], min(2 * k, len(ids) - 1))[: 2 * k]
            near = near[bound[row][near] > -np.inf]
            if not len(near):
                continue
            exact = np.sort(vectors[near] @ queries[q])
            least = exact[-k] if len(exact) >= k else -np.inf
            alive = np.flatnonzero((bound[row] >= least - slack) & (bound[row] > -np.inf))
            for of_queries, of_vectors in levels[1:]:
                alive = alive[of_vectors[alive] @ of_queries[q] >= least - slack]
            scores = vectors[alive] @ queries[q]
            best = np.lexsort((ids[alive], -scores))[:k]
            found.append(np.stack([np.full(len(best), q), alive[best], scores[best]], 1))
    return np.concatenate(found)


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return np.asarray(column.flatten(), np.int64).reshape(len(column), size)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, queries_at_once: int = 20_000) -> DataFrame:
    """The ``k`` highest inner products of every query: ``query_id, rank, vec_id, score``.

    Both inputs have ``vec_id`` and ``numbers`` (array<bigint>, no nulls).  A
    query is not compared with rows of its own id or of another length; ties
    go to the smaller id.  Queries are sent to all tasks in blocks of about
    ``queries_at_once`` rows, so what is broadcast does not grow with the data.
    """
    total = queries.count()
    blocks = max(1, math.ceil(total / queries_at_once))
    spark, results = vectors.sparkSession, []
    numbered = queries.select("vec_id", "numbers", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"))
    for block in range(blocks):
        rows = numbered.filter(F.col("block") == block).select("vec_id", "numbers").toArrow().combine_chunks()
        by_size = {}
        if rows.num_rows:
            column = rows.column("numbers").combine_chunks() if hasattr(rows.column("numbers"), "combine_chunks") else rows.column("numbers")
            lengths = np.asarray(column.value_lengths())
            for size in np.unique(lengths[lengths > 0]):
                own = np.flatnonzero(lengths == size)
                by_size[int(size)] = (np.asarray(rows.column("vec_id"))[own], _matrix(column.take(pa.array(own)), int(size)))
        shared = spark.sparkContext.broadcast(by_size)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                column, ids = batch.column("numbers"), np.asarray(batch.column("vec_id"))
                lengths = np.asarray(column.value_lengths())
                for size, (query_ids, wanted) in shared.value.items():
                    own = np.flatnonzero(lengths == size)
                    if len(own):
                        found = best_matches(wanted, query_ids, _matrix(column.take(pa.array(own)), size), ids[own], k)
                        columns = [query_ids[found[:, 0]], ids[own][found[:, 1]], found[:, 2]]
                        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

        best = W.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
        found = vectors.select("vec_id", "numbers").mapInArrow(search, "query_id bigint, vec_id bigint, score bigint")
        ranked = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
        results.append(staged(ranked.select("query_id", "rank", "vec_id", "score"), "matches"))
    out = results[0]
    for more in results[1:]:
        out = out.union(more)
    return out


def whole_vectors(embeddings: DataFrame, factor: int = 64) -> DataFrame:
    """Vectors in whole numbers, ``floor(factor * x)``; those null or with a null or non-finite part are left out."""
    numbers = F.transform("embedding", lambda x: F.floor(x.cast("double") * factor))
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return embeddings.filter("vec_id is not null and embedding is not null").filter(~F.coalesce(bad, F.lit(True))).select(
        "vec_id", numbers.alias("numbers")
    )


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty best matches of every twentieth embedding among all others."""
    vectors = staged(whole_vectors(read_table(spark, folder, "embeddings")), "vectors")
    return nearest_vectors(vectors, vectors.filter("vec_id % 20 = 0"))
