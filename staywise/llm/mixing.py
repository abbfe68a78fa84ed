"""Mixing sources by temperature, realised as whole and partial passes over each source.

A source's weight is its token share raised to an exponent between 0 and 1
(1 keeps the natural mix, 0 weighs all sources alike).  The exponent is found
by bisection: the lowest that keeps repetition within its limit, or the one at
which the mix reaches a target entropy.  Weights times the budget say how often
each source is passed: whole passes take every document, the last one takes a
permutation of the documents up to the source's share of the budget.
"""

from __future__ import annotations

import math
from typing import Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from staywise.llm.tables import read_table, staged

BLANKS = " \t\n\x0b\x0c\r"
MIX_COLUMNS = ["source", "tokens", "weight", "passes", "cut"]


def source_tokens(docs: DataFrame) -> DataFrame:
    """``docs`` with ``mix_tokens`` (words of the text) and ``mix_order`` (a hash that fixes the permutation)."""
    bare = F.btrim(F.coalesce("text", F.lit("")), F.lit(BLANKS))
    words = F.when(bare == "", 0).otherwise(F.size(F.split(bare, r"[\x20\x09-\x0D]+")))
    return docs.withColumns({"mix_tokens": words.cast("long"), "mix_order": F.xxhash64("doc_id", "text", F.lit(3))})


def find_exponent(sources: DataFrame, max_repetition: Optional[float], entropy: Optional[float], steps: int = 40) -> float:
    """Bisect the exponent over one small aggregate of the source table per step.

    With ``entropy`` (in nats), the mix of highest exponent that reaches it;
    with ``max_repetition``, the lowest exponent at which no source is passed
    more than that many times as often as the largest one.
    """
    shares = sources.filter("tokens > 0").select(F.log("tokens").alias("size"))
    ends = shares.agg(F.min("size").alias("low"), F.max("size").alias("high")).first()
    if ends["high"] is None or ends["high"] == ends["low"]:
        return 1.0

    def fits(exponent: float) -> bool:
        """True while the exponent is at least as high as needed."""
        if entropy is None:
            return (ends["high"] - ends["low"]) * (1 - exponent) <= math.log(max_repetition)
        power = F.exp((F.col("size") - ends["high"]) * exponent)
        row = shares.agg(F.sum(power).alias("z"), F.sum(power * (F.col("size") - ends["high"]) * exponent).alias("e")).first()
        return math.log(row["z"]) - row["e"] / row["z"] <= entropy

    low, high = 0.0, 1.0
    if fits(low):
        return low
    for _ in range(steps if entropy is None else min(steps, 15)):
        middle = (low + high) / 2
        low, high = (low, middle) if fits(middle) else (middle, high)
    return high


def plan_mix(
    counted: DataFrame,
    max_repetition: Optional[float] = 2.0,
    entropy: Optional[float] = None,
    budget_tokens: Optional[int] = None,
    block_tokens: int = 5_000_000,
) -> DataFrame:
    """One row per source: tokens, weight, whole ``passes`` and the ``cut`` of the last, partial pass.

    ``budget_tokens`` defaults to the least at which every document is used.
    A document joins the partial pass if its ``mix_order`` lies below the cut.
    The cut is found in two steps, first among blocks of the permutation, then
    among the documents of one block, so no source is sorted as a whole.
    """
    sources = staged(
        counted.groupBy("source").agg(F.sum("mix_tokens").alias("tokens"), F.count("*").alias("rows")), "sources"
    )
    exponent = find_exponent(sources, max_repetition, entropy)
    top = sources.agg(F.max("tokens").alias("most"), F.sum("tokens").alias("all")).first()
    most = max(top["most"] or 0, 1)
    power = F.when(F.col("tokens") > 0, F.pow(F.col("tokens") / most, F.lit(exponent))).otherwise(F.lit(0.0))
    norm = sources.agg(F.sum(power)).first()[0] or 1.0
    budget = float(budget_tokens) if budget_tokens is not None else most * norm
    weight = power / norm
    turns = F.when(F.col("tokens") > 0, F.round(weight * budget / F.col("tokens"), 9)).otherwise(F.lit(1.0))
    planned = sources.select(
        "source", "tokens", weight.alias("weight"), F.floor(turns).alias("passes"),
        ((turns - F.floor(turns)) * F.col("tokens")).alias("wanted"),
        F.greatest(F.ceil(F.col("tokens") / block_tokens), F.lit(1)).alias("blocks"),
    )
    same = F.col("p.source").eqNullSafe(F.col("d.source"))
    # the place of a document in its source's permutation, from 0 up to 2 ** 32
    place = F.shiftrightunsigned("mix_order", 32)
    dealt = counted.select("source", "mix_tokens", "mix_order", place.alias("place")).alias("d").join(
        planned.filter("wanted > 0").alias("p"), same
    ).select("d.*", "wanted", F.floor(F.col("place") * F.col("blocks") / float(1 << 32)).alias("block"))
    sums = dealt.groupBy("source", "block").agg(F.sum("mix_tokens").alias("held"), F.first("wanted").alias("wanted"))
    running = F.sum("held").over(W.partitionBy("source").orderBy("block"))
    edge = sums.withColumn("upto", running).filter(
        (F.col("upto") >= F.col("wanted")) & (F.col("upto") - F.col("held") < F.col("wanted"))
    ).select("source", "block", (F.col("wanted") - F.col("upto") + F.col("held")).alias("left"))
    inside = dealt.drop("wanted").alias("d").join(
        staged(edge, "edges").alias("e"), F.col("d.source").eqNullSafe(F.col("e.source")) & (F.col("d.block") == F.col("e.block"))
    ).select("d.source", "mix_order", "mix_tokens", "left")
    order = W.partitionBy("source").orderBy("place")
    ranked = inside.select("source", "left", "mix_tokens", F.shiftrightunsigned("mix_order", 32).alias("place"))
    filled = ranked.withColumn("upto", F.sum("mix_tokens").over(order)).filter("upto <= left")
    first = ranked.groupBy("source").agg(F.min("place").alias("start"))
    cuts = first.join(filled.groupBy(F.col("source").alias("s")).agg((F.max("place") + 1).alias("cut")), F.col("source").eqNullSafe(F.col("s")), "left")
    cuts = cuts.select(F.col("source").alias("of"), F.coalesce("cut", "start").alias("cut"))
    return staged(
        planned.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left")
        .select("source", "tokens", "weight", "passes", F.coalesce("cut", F.lit(0).cast("long")).alias("cut")),
        "mix",
    )


def mix_sources(docs: DataFrame, **limits) -> DataFrame:
    """Repeat each document as often as the mix asks for; see ``plan_mix`` for the limits.

    Returns the columns of ``docs`` and ``mix_pass`` (0 for the first use of a
    document), ``mix_position`` (a hash that shuffles each pass) and
    ``mix_weight``.  Documents without a source form a source of their own;
    sources without a single word are passed once.  Order a training file by
    pass and position to read it in mixed blocks.
    """
    names = [c for c in docs.columns if c not in ("mix_pass", "mix_position", "mix_weight", "mix_tokens", "mix_order")]
    counted = source_tokens(docs.select(*names))
    plan = plan_mix(staged(counted.select("source", "mix_tokens", "mix_order"), "token_counts"), **limits)
    turns = plan.select(F.col("source").alias("mix_source"), F.col("weight").alias("mix_weight"), "passes", "cut")
    uses = F.col("passes") + (F.shiftrightunsigned("mix_order", 32) < F.col("cut")).cast("long")
    joined = docs.select(*names).withColumn("mix_order", F.xxhash64("doc_id", "text", F.lit(3))).join(
        turns, F.col("source").eqNullSafe(F.col("mix_source"))
    )
    used = joined.withColumn("uses", uses).filter("uses > 0")
    repeated = used.select(*names, "mix_order", "mix_weight", F.explode(F.sequence(F.lit(0).cast("long"), F.col("uses") - 1)).alias("mix_pass"))
    return repeated.select(*names, "mix_pass", F.xxhash64("mix_order", "mix_pass").alias("mix_position"), "mix_weight")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents a training run reads, in which pass: no source more than twice as often as the largest."""
    return mix_sources(read_table(spark, folder, "documents")).drop("text")
