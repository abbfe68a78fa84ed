"""Seeded stratified splits, folds, class weights and SMOTE oversampling.

Row order inside each class comes from a 64-bit hash of (seed, key), so
assignments depend only on the seed and the keys, never on partitioning.
Ranks within a class are computed with the range-partitioned
``global_rank`` (no single-task window); the per-class test sizes are
decided from two class counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from fractions import Fraction
from typing import Optional, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.store import written
from .ordering import _partitions, cumulative, global_rank


def class_counts(df: DataFrame, label: str) -> dict:
    return {r[0]: r[1] for r in df.groupBy(label).count().collect()}


def _class_ranks(df: DataFrame, label: str, key: str, seed: int) -> tuple:
    """Adds ``_crank``: 0-based position of each row within its class in hash order."""
    hashed = df.withColumn("_h", F.xxhash64(F.lit(seed), F.col(key)))
    counts = class_counts(df, label)
    ranked = global_rank(hashed, [F.col(label), F.col("_h"), F.col(key)], "_grank")
    starts, acc = {}, 0
    for c in sorted(counts):
        starts[c] = acc
        acc += counts[c]
    start_col = F.element_at(
        F.create_map(*[x for c in sorted(counts) for x in (F.lit(c), F.lit(starts[c]))]), F.col(label)
    )
    return ranked.withColumn("_crank", F.col("_grank") - 1 - start_col).drop("_grank"), counts


def test_sizes(counts: dict, test_share: float) -> dict:
    """Per-class test sizes summing to ceil(share * n), each within one row of share * n_c."""
    share = Fraction(str(test_share))
    n = sum(counts.values())
    total = math.ceil(share * n)
    exact = {c: share * k for c, k in counts.items()}
    sizes = {c: math.floor(v) for c, v in exact.items()}
    rest = total - sum(sizes.values())
    for c in sorted(counts, key=lambda c: (-(exact[c] - sizes[c]), c))[:rest]:
        sizes[c] += 1
    return sizes


def stratified_split(df: DataFrame, label: str, key: str, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Adds ``split`` ('train' or 'test') with the same class shares in both parts."""
    ranked, counts = _class_ranks(df, label, key, seed)
    sizes = test_sizes(counts, test_share)
    size_col = F.element_at(
        F.create_map(*[x for c in sorted(sizes) for x in (F.lit(c), F.lit(sizes[c]))]), F.col(label)
    )
    return ranked.withColumn(
        "split", F.when(F.col("_crank") < size_col, F.lit("test")).otherwise(F.lit("train"))
    ).drop("_h", "_crank")


def stratified_folds(df: DataFrame, label: str, key: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Adds ``fold`` in 0..k-1; each class is dealt round-robin in hash order."""
    ranked, _ = _class_ranks(df, label, key, seed)
    return ranked.withColumn("fold", (F.col("_crank") % k).cast("int")).drop("_h", "_crank")


def class_weights(df: DataFrame, label: str, positive_weight: Optional[float] = None) -> DataFrame:
    """Per-class rows and weight: balanced n / (classes * rows), or a fixed positive weight."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    if positive_weight is not None:
        weight = F.when(F.col(label) == 1, F.lit(float(positive_weight))).otherwise(F.lit(1.0))
    else:
        whole = Window.partitionBy()
        weight = F.sum("rows").over(whole) / (F.count(F.lit(1)).over(whole) * F.col("rows"))
    return counts.withColumn("weight", weight.cast("double"))


def with_weights(df: DataFrame, label: str, weights: DataFrame, name: str = "weight") -> DataFrame:
    """Attach the per-class weight (a table of at most a few rows, broadcast)."""
    return df.join(F.broadcast(weights.select(label, F.col("weight").alias(name))), label, "left")


# ------------------------------------------------------------------ SMOTE

SMOTE_SCHEMA = "user_pseudo_id string, conversion int, synthetic boolean, features array<double>"


#: Distinct vectors in a block of the neighbour search.
BLOCK_ROWS = 256


def _projection_direction(df: DataFrame, vec: str, dim: int, seed: int) -> list:
    """A unit vector close to the coordinate axis with most of the variance, with a seeded random share of the others.

    Any unit direction keeps the neighbour search exact.  The main axis makes
    bands narrow; the others tell rows apart that are equal on it.
    """
    var = df.select(*[F.var_pop(F.col(vec)[i]).alias(f"v{i}") for i in range(dim)]).first()
    v = np.array([float(var[i] or 0.0) for i in range(dim)])
    direction = np.random.default_rng(seed).normal(size=dim) * 0.3 / max(dim, 1) ** 0.5
    direction[int(v.argmax())] = 1.0
    return list(direction / np.linalg.norm(direction))


def _neighbour_bounds(points: DataFrame, vec: str, k: int, candidates: int) -> DataFrame:
    """``points`` with ``_r``, an upper bound of the distance to the ``k``-th nearest other point.

    Each is measured against its neighbours in the order of ``_p``, one Arrow batch at a time.
    """

    def bound(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before = None
        for pdf in batches:
            own = np.array(pdf[vec].tolist(), dtype=float).reshape(len(pdf), -1)
            x = own if before is None else np.concatenate([before, own])
            distances = []
            for o in range(1, min(candidates, len(x) - 1) + 1):
                d = np.sqrt(((x[o:] - x[:-o]) ** 2).sum(axis=1))
                distances += [np.append(d, np.full(o, np.inf)), np.append(np.full(o, np.inf), d)]
            nearest = np.partition(np.stack(distances), k - 1, axis=0)[k - 1] if len(distances) >= k else np.full(len(x), np.inf)
            before = x[-candidates:]
            yield pdf.assign(_r=nearest[len(x) - len(pdf) :])

    ordered = points.repartitionByRange("_p", "_id").sortWithinPartitions("_p", "_id")
    return ordered.mapInPandas(bound, T.StructType([*points.schema.fields, T.StructField("_r", T.DoubleType())]))


def _near_pairs(placed: DataFrame, vec: str, most: int) -> DataFrame:
    """For each row of ``placed`` the ``most`` nearest rows of every block in its band: ``_x, _id, _d``.

    Whole blocks are compared at once, so a task holds two blocks and their distances.
    """

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, reach, own, other_ids, other in zip(*batch.columns, strict=True):
                ids, other_ids = ids.values, other_ids.values
                x, y = (side.values.to_numpy().reshape(len(names), -1) for side, names in ((own, ids), (other, other_ids)))
                squares = np.zeros((len(x), len(y)))
                for a, b in zip(x.T, y.T, strict=True):
                    squares += (a[:, None] - b) ** 2
                distances = np.sqrt(squares)
                order = np.argsort(distances, axis=1, kind="stable")[:, :most]
                near = np.take_along_axis(distances, order, axis=1)
                row, column = np.nonzero(near <= reach.values.to_numpy()[:, None])
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(row)), other_ids.take(pa.array(order[row, column])), pa.array(near[row, column])], ["_x", "_id", "_d"])

    # Rows of a block are in the order of their ids, which decides between equal distances.
    members = F.sort_array(F.collect_list(F.struct("_id", "_reach", F.col(vec).alias("_v"))))
    blocks = placed.groupBy("_block").agg(members.alias("_m"), F.min("_from").alias("_from"), F.max("_to").alias("_to"))
    blocks = written(blocks.select("_block", "_from", "_to", F.col("_m._id").alias("_ids"), F.col("_m._reach").alias("_reach"), F.flatten("_m._v").alias("_values")), "blocks")
    own = blocks.select(F.explode(F.sequence("_from", "_to")).alias("_block"), F.col("_ids").alias("_own_ids"), "_reach", F.col("_values").alias("_own"))
    # A few pairs of blocks are much work, so their tasks must not be merged for being small.
    tasks = _partitions(placed)
    others = blocks.select("_block", "_ids", "_values").repartition(tasks, "_block")
    pairs = own.repartition(tasks, "_block").join(others, "_block").drop("_block")
    return pairs.mapInArrow(compare, "_x string, _id string, _d double")


def nearest_minority_neighbours(minority: DataFrame, key: str, vec: str, k: int = 5, seed: int = 42,
                                candidates: int = 16) -> DataFrame:
    """Exact k nearest other rows (Euclidean) of every row of ``minority``: ``key, neighbour, neighbour_vec, neighbour_no``.

    Equal vectors are searched once, whatever their number.  Distinct vectors
    are numbered in the order of a projection and cut into blocks of
    ``BLOCK_ROWS``.  The neighbours of a vector within its bound have
    projections within that bound too, so it meets only the blocks that its
    band covers.  With more rows the bands get narrower, and the number of
    pairs grows about as the number of rows.
    """
    first = minority.select(vec).first()
    if first is None:
        return minority.sparkSession.createDataFrame([], f"{key} string, neighbour string, neighbour_vec array<double>, neighbour_no int")
    direction = F.array(*[F.lit(float(x)) for x in _projection_direction(minority, vec, len(first[0]), seed)])
    dot = F.aggregate(F.zip_with(vec, direction, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x)
    # A few rows stand for all that have the same vector: enough for k neighbours besides any one of them.
    copies = F.row_number().over(Window.partitionBy(vec).orderBy(key))
    few = minority.select(key, vec).withColumn("_copy", copies).filter(F.col("_copy") <= k + 1)
    points = few.groupBy(vec).agg(F.sort_array(F.collect_list(key)).alias("_keys")).withColumn("_id", F.col("_keys")[0]).withColumn("_p", dot)
    bounded = written(_neighbour_bounds(points, vec, k, candidates), "bounded_points").withColumn("_r", F.when(F.size("_keys") > k, 0.0).otherwise(F.col("_r")))
    # The bound came from numpy and the distance from Spark: allow for rounding.
    reach = F.col("_r") * (1 + 1e-9) + 1e-9 * (1 + F.abs("_p"))
    marks = bounded.select("_id", F.explode(F.array(*[
        F.struct(F.lit(side).alias("side"), (F.col("_p") + side * reach).alias("at"), F.lit(float(side == 0)).alias("points")) for side in (-1, 0, 1)
    ])).alias("m")).select("_id", "m.*")
    places = cumulative(marks, [], [F.col("at"), F.col("side")], ["points"]).groupBy("_id").agg(*[
        F.max(F.when(F.col("side") == side, F.floor(F.col("cum_points") / BLOCK_ROWS))).alias(name) for side, name in ((-1, "_from"), (0, "_block"), (1, "_to"))
    ])
    placed = written(bounded.join(places, "_id"), "placed_points")
    closest = Window.partitionBy("_x").orderBy("_d", "_id")
    nearest = _near_pairs(placed.withColumn("_reach", reach), vec, k + 1).withColumn("_n", F.row_number().over(closest)).filter(F.col("_n") <= k + 1)
    found = (
        nearest.join(placed.select("_id", F.col("_keys").alias("_ykeys"), F.col(vec).alias("_yv")), "_id")
        .groupBy("_x").agg(F.sort_array(F.collect_list(F.struct("_d", "_ykeys", "_yv"))).alias("_found"))
        .select("_x", F.flatten(F.transform("_found", lambda f: F.transform(f["_ykeys"], lambda y: F.struct(y.alias("neighbour"), f["_yv"].alias("neighbour_vec"))))).alias("_near"))
    )
    every = minority.select(key, vec).join(placed.select(vec, F.col("_id").alias("_x")), vec).select(key, "_x").join(written(found, "neighbours"), "_x")
    own = F.slice(F.filter("_near", lambda y: y["neighbour"] != F.col(key)), 1, k)
    return every.select(key, F.posexplode(own).alias("neighbour_no", "y")).select(key, "y.neighbour", "y.neighbour_vec", "neighbour_no")


def smote(train: DataFrame, label: str, key: str, vec: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Training rows plus synthetic minority rows up to parity.

    Synthetic row ``s`` (0-based, s < majority - minority) starts from the
    minority row at hash-order position ``s mod m`` and moves a seeded
    fraction ``lambda`` in [0, 1) towards one of that row's k nearest other
    minority rows, chosen by a seeded hash.  Output columns:
    ``key, label, synthetic, features`` (array of doubles; key null for
    synthetic rows).
    """
    counts = class_counts(train, label)
    if len(counts) < 2:
        return train.select(key, label, F.lit(False).alias("synthetic"), F.col(vec).alias("features"))
    minority_label = min(counts, key=lambda c: (counts[c], c))
    majority_label = max(counts, key=lambda c: (counts[c], -c))
    m, big = counts[minority_label], counts[majority_label]
    need = big - m
    base = train.select(F.col(key), F.col(label), F.lit(False).alias("synthetic"), F.col(vec).alias("features"))
    if need <= 0 or m < 2:
        return base
    minority = train.filter(F.col(label) == minority_label).select(key, vec)
    kk = min(k, m - 1)
    neighbours = nearest_minority_neighbours(minority, key, vec, kk, seed)
    ranked = global_rank(
        minority.withColumn("_h", F.xxhash64(F.lit(seed), F.col(key))), [F.col("_h"), F.col(key)], "_rk"
    ).select(key, vec, (F.col("_rk") - 1).alias("_pos"))
    # Synthetic row s uses minority row s mod m; each row serves ceil(need / m) times at most.
    rounds = (need + m - 1) // m
    reps = ranked.select(
        key, vec, F.explode(F.sequence(F.lit(0), F.lit(rounds - 1))).alias("_round"), "_pos"
    ).withColumn("_s", F.col("_round") * F.lit(m) + F.col("_pos")).filter(F.col("_s") < need)
    # Every row has k neighbours; choosing among those found keeps the count
    # exact even if a tie at the k-th distance was cut.
    found = neighbours.groupBy(key).agg(F.count(F.lit(1)).alias("_found"))
    reps = reps.join(found, key).withColumn(
        "neighbour_no", F.pmod(F.xxhash64(F.lit(seed + 1), F.col("_s")), F.col("_found")).cast("int")
    ).withColumn(
        "_lambda", (F.pmod(F.xxhash64(F.lit(seed + 2), F.col("_s")), F.lit(1 << 30)) / F.lit(float(1 << 30)))
    )
    joined = reps.join(neighbours, [key, "neighbour_no"])
    synth = joined.select(
        F.lit(None).cast("string").alias(key),
        F.lit(minority_label).cast("int").alias(label),
        F.lit(True).alias("synthetic"),
        F.zip_with(vec, "neighbour_vec", lambda x, y: x + F.col("_lambda") * (y - x)).alias("features"),
    )
    return base.unionByName(synth)
