"""Order-dependent aggregates without single-task windows.

A window with no ``partitionBy`` (a global rank, a running total over a
whole table) runs in one task.  These helpers range-partition the rows
instead, do the ordered work inside each partition with Arrow batches, and
add per-partition offsets, which are one small row per partition and group:

* ``global_rank``      - consecutive 1-based ranks over a total order.
* ``cumulative``       - running totals within groups, in value order.
* ``exact_quantiles``  - quantiles with linear interpolation between order
  statistics, from counts per distinct value (no group is held in memory).
"""

from __future__ import annotations

from typing import Iterable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

PID = "_pid"
POS = "_pos"


def _partitions(df: DataFrame) -> int:
    conf = df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    return max(1, int(conf))


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Adds ``name``: 1-based consecutive ranks along ``order`` (which must be a total order)."""
    ranged = df.repartitionByRange(_partitions(df), *order).sortWithinPartitions(*order)
    tagged = ranged.withColumn("_mid", F.monotonically_increasing_id()).select(
        "*",
        F.shiftright(F.col("_mid"), 33).alias(PID),
        F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)).alias(POS),
    ).drop("_mid")
    # Positions depend on the partition a row was read in; checkpointing fixes
    # them before the two branches below read them (adaptive execution may
    # coalesce a shared shuffle differently for each reader).
    tagged = tagged.checkpoint(eager=True)
    sizes = tagged.groupBy(PID).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        PID,
        (F.sum("_n").over(Window.orderBy(PID).rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, subset=["_off"])
    # One row per partition: a bounded broadcast.
    return (
        tagged.join(F.broadcast(offsets), PID)
        .withColumn(name, (F.col("_off") + F.col(POS) + 1).cast("long"))
        .drop(PID, POS, "_off")
    )


def cumulative(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    values: Sequence[str],
    descending: bool = False,
) -> DataFrame:
    """Adds ``cum_<v>`` running totals (inclusive) of ``values`` within ``groups``.

    Rows are range-partitioned by ``groups`` then ``order``; each partition
    accumulates its sorted rows in Arrow batches, and the totals of earlier
    partitions of the same group are added as offsets.
    """
    groups = list(groups)
    sort_cols = [F.col(g) for g in groups] + [o.desc() if descending else o for o in order]
    ranged = df.repartitionByRange(_partitions(df), *sort_cols).sortWithinPartitions(*sort_cols)
    ranged = ranged.withColumn(PID, F.spark_partition_id())
    out_schema = T.StructType(
        ranged.schema.fields + [T.StructField(f"_local_{v}", T.DoubleType()) for v in values]
    )

    def accumulate(batches: Iterable[pd.DataFrame]):
        carry: dict = {}
        for pdf in batches:
            if pdf.empty:
                yield pdf.assign(**{f"_local_{v}": pd.Series(dtype="float64") for v in values})
                continue
            keys = [tuple(x) for x in pdf[groups].itertuples(index=False)] if groups else [()] * len(pdf)
            key_s = pd.Series(keys, index=pdf.index)
            for v in values:
                vals = pdf[v].astype("float64").fillna(0.0)
                local = vals.groupby(key_s, sort=False).cumsum()
                base = key_s.map(lambda k: carry.get((v, k), 0.0))
                pdf[f"_local_{v}"] = local + base
                last = (local + base).groupby(key_s, sort=False).last()
                for k, total in last.items():
                    carry[(v, k)] = float(total)
            yield pdf

    # Partition ids are fixed by a checkpoint before the totals are derived
    # from the same rows (see ``global_rank``).
    local = ranged.mapInPandas(accumulate, out_schema).checkpoint(eager=True)
    totals = local.groupBy(PID, *groups).agg(*[F.sum(F.col(v).cast("double")).alias(f"_tot_{v}") for v in values])
    w = Window.partitionBy(*groups).orderBy(PID).rowsBetween(Window.unboundedPreceding, -1) if groups else \
        Window.orderBy(PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        PID, *groups, *[F.coalesce(F.sum(f"_tot_{v}").over(w), F.lit(0.0)).alias(f"_off_{v}") for v in values]
    )
    # At most (partitions + groups) rows: a bounded broadcast.
    joined = local.join(F.broadcast(offsets), [PID, *groups], "left")
    return joined.select(
        *[c for c in df.columns],
        *[(F.col(f"_local_{v}") + F.coalesce(F.col(f"_off_{v}"), F.lit(0.0))).alias(f"cum_{v}") for v in values],
    )


def exact_quantiles(
    df: DataFrame, groups: Sequence[str], value: str, probs: Sequence[float]
) -> DataFrame:
    """Quantiles of ``value`` per group: linear interpolation at position p*(n-1).

    Returns one row per group with ``n`` and one column ``q_<i>`` per
    probability.  Works from counts per distinct value; a group's values are
    never gathered into one task.
    """
    groups = list(groups)
    counts = (
        df.filter(F.col(value).isNotNull())
        .groupBy(*groups, value)
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    cum = cumulative(counts, groups, [F.col(value)], ["_c"])
    cum = cum.withColumn("_lo_rank", F.col("cum__c") - F.col("_c")).withColumn("_hi_rank", F.col("cum__c"))
    sizes = counts.groupBy(*groups).agg(F.sum("_c").alias("n"))
    targets = sizes.select(
        *groups, "n",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(i).alias("qi"), (F.lit(p) * (F.col("n") - 1)).alias("h"))
                    for i, p in enumerate(probs)
                ]
            )
        ).alias("t"),
    ).select(*groups, "n", "t.qi", "t.h")
    targets = targets.select(
        *groups, "n", "qi", "h",
        F.explode(F.array(F.floor("h").cast("long"), F.ceil("h").cast("long"))).alias("r"),
    ).withColumn("side", F.when(F.col("r") == F.floor("h"), F.lit(0)).otherwise(F.lit(1)))
    # Targets are (groups x probabilities x 2) rows: bounded by the group count.
    hit = cum.join(
        F.broadcast(targets),
        [*groups],
    ).filter((F.col("r") >= F.col("_lo_rank")) & (F.col("r") < F.col("_hi_rank")))
    picked = hit.groupBy(*groups, "n", "qi", "h").agg(
        F.min(F.when(F.col("r") == F.floor("h"), F.col(value))).alias("_lo"),
        F.max(F.when(F.col("r") == F.ceil("h"), F.col(value))).alias("_hi"),
    )
    q = picked.withColumn(
        "_q", F.col("_lo").cast("double") + (F.col("h") - F.floor("h")) * (F.col("_hi") - F.col("_lo")).cast("double")
    )
    wide = q.groupBy(*groups, "n").pivot("qi", list(range(len(probs)))).agg(F.first("_q"))
    return wide.select(*groups, F.col("n").cast("long").alias("n"),
                       *[F.col(str(i)).alias(f"q_{i}") for i in range(len(probs))])
