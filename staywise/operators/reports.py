"""Descriptive reports over events, profiles and booking facts.

Frequency tables, top-N buckets, funnels, group means, check-in demand by
month and by day, zero-filled demand calendars, box-plot figures, quantile
summaries and table profiles.  Each is a DataFrame aggregate; order-
dependent parts use the range-partitioned helpers of ``ordering``.
"""

from __future__ import annotations

import datetime as dt
from typing import Optional, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.store import written
from .ordering import exact_quantiles

OTHER = "Other"
BOX_METRICS = ("num_views", "num_events", "num_engagement", "num_scrolls", "seconds_since_first_touch")
FACTS = ("purchase", "add_to_cart", "no_availability")


def top_values(df: DataFrame, column: str, n: int) -> DataFrame:
    """The ``n`` commonest non-null values of ``column`` (ties by smaller text), with counts."""
    counts = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    return counts.orderBy(F.col("rows").desc(), F.col(column)).limit(n)


def bucket_top_n(df: DataFrame, column: str, n: int, output: Optional[str] = None) -> DataFrame:
    """Every row with the ``n`` commonest values of ``column`` kept and all others and null as 'Other'.

    For rows that are needed one by one; ``top_n_groups`` serves totals with a single read of ``df``.
    """
    keep = top_values(df, column, n).select(F.col(column).alias("_kept"))
    joined = df.join(F.broadcast(keep), df[column] == keep["_kept"], "left")
    return joined.withColumn(output or column, F.coalesce(F.col("_kept"), F.lit(OTHER))).drop("_kept")


def top_n_groups(df: DataFrame, column: str, n: int, output: str, **sums: Column) -> DataFrame:
    """``rows`` and the given sums per value of ``column``: its ``n`` commonest values, all others and null as 'Other'.

    ``df`` is read once.  Its counts per value are written, and only their
    tail is folded; the kept list has at most ``n`` rows, so it is broadcast.
    """
    totals = {"rows": F.count(F.lit(1)), **{name: F.sum(value) for name, value in sums.items()}}
    counts = written(df.groupBy(column).agg(*[total.alias(name) for name, total in totals.items()]), "counts")
    top = counts.filter(F.col(column).isNotNull()).orderBy(F.col("rows").desc(), F.col(column)).limit(n)
    kept = counts.join(F.broadcast(top.select(F.col(column).alias("_kept"))), F.col(column) == F.col("_kept"), "left")
    return kept.groupBy(F.coalesce(F.col("_kept"), F.lit(OTHER)).alias(output)).agg(*[F.sum(name).alias(name) for name in totals])


def frequency(df: DataFrame, column: str, count_name: str = "rows") -> DataFrame:
    return df.groupBy(column).agg(F.count(F.lit(1)).alias(count_name))


def ranked(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Adds a 1-based rank along ``order``; for small report tables (one row per group)."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


# ---------------------------------------------------------------- events

def conversion_funnel(events: DataFrame, steps: DataFrame) -> DataFrame:
    """Event counts per funnel step and each step's share of the step before it."""
    counts = events.groupBy("event_name").agg(F.count(F.lit(1)).alias("events"))
    per_step = steps.join(counts, "event_name", "left").select(
        F.col("step_no").cast("int").alias("step_no"), "event_name",
        F.coalesce(F.col("events"), F.lit(0)).cast("long").alias("events"),
    )
    prev = per_step.select((F.col("step_no") + 1).alias("step_no"), F.col("events").alias("_prev"))
    return per_step.join(prev, "step_no", "left").select(
        "step_no", "event_name", "events",
        F.when(F.col("_prev") > 0, F.col("events") / F.col("_prev")).alias("share_of_previous"),
    )


def event_name_counts(events: DataFrame) -> DataFrame:
    named = events.filter(F.col("user_pseudo_id").isNotNull() & F.col("event_name").isNotNull())
    counts = frequency(named, "event_name", "events")
    return ranked(counts, [F.col("events").desc(), F.col("event_name")])


def events_by_country(events_with_country: DataFrame) -> DataFrame:
    """Event rows by country; the ten commonest kept, others and null as 'Other'."""
    return top_n_groups(events_with_country, "country", 10, "country_group").withColumnRenamed("rows", "events")


# ---------------------------------------------------------------- profiles

def with_share(counts: DataFrame, count_col: str, name: str = "share") -> DataFrame:
    """Adds each row's share of the column total; for small per-group report tables."""
    return counts.withColumn(name, F.col(count_col) / F.sum(count_col).over(Window.partitionBy()))


def visitors_by_country(profiles: DataFrame) -> DataFrame:
    return with_share(top_n_groups(profiles, "country", 10, "country_group").withColumnRenamed("rows", "visitors"), "visitors")


def top_country_conversion(users: DataFrame) -> DataFrame:
    converted = F.coalesce(F.col("purchase") | F.col("add_to_cart"), F.lit(False)).cast("long")
    groups = top_n_groups(users, "country", 10, "country_group", converted=converted).withColumnRenamed("rows", "visitors")
    return groups.withColumn("conversion_rate", F.col("converted") / F.col("visitors"))


def _mean_events(profiles: DataFrame, column: str, n: int, output: str) -> DataFrame:
    groups = top_n_groups(profiles, column, n, output, events=F.col("num_events"))
    return groups.select(output, F.col("rows").alias("visitors"), (F.col("events") / F.col("rows")).alias("mean_num_events"))


def mean_events_by_country(profiles: DataFrame) -> DataFrame:
    means = _mean_events(profiles, "country", 10, "country_group")
    return ranked(means, [F.col("mean_num_events").desc(), F.col("country_group")])


def top_brands(profiles: DataFrame) -> DataFrame:
    top = top_values(profiles, "brand", 15).withColumnRenamed("rows", "visitors")
    return ranked(top, [F.col("visitors").desc(), F.col("brand")])


def mean_events_by_brand(profiles: DataFrame) -> DataFrame:
    return _mean_events(profiles, "brand", 15, "brand_group")


def buyer_days_to_last_event(profiles: DataFrame) -> DataFrame:
    """Buyers' mean days from first touch to their latest event, by country."""
    buyers = profiles.filter(F.col("purchase"))
    means = buyers.groupBy("country").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.avg(F.col("seconds_since_first_touch") / F.lit(86400.0)).alias("mean_days"),
    )
    return ranked(means, [F.col("mean_days").desc(), F.col("country")])


# ---------------------------------------------------------------- facts

def nightly_price_by_hotel(purchases: DataFrame) -> DataFrame:
    priced = purchases.withColumn(
        "price_per_night",
        F.when(F.col("total_nights") != 0, F.col("price") / F.col("total_nights")),
    )
    return priced.filter(F.col("hotel_name").isNotNull()).groupBy("hotel_name").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.count("price_per_night").alias("priced_nights_rows"),
        F.avg("price_per_night").alias("mean_price_per_night"),
    )


def purchases_by_hotel(purchases: DataFrame, exclude_hotel: Optional[str] = None) -> DataFrame:
    named = purchases.filter(F.col("hotel_name").isNotNull())
    if exclude_hotel is not None:
        named = named.filter(F.col("hotel_name") != F.lit(exclude_hotel))
    return with_share(frequency(named, "hotel_name", "purchases"), "purchases")


def stay_lead_time(purchases: DataFrame) -> DataFrame:
    """How many days ahead guests book, per hotel and check-in month, with exact quartiles."""
    known = purchases.filter(F.col("hotel_name").isNotNull() & F.col("days_to_check_in").isNotNull())
    days = F.col("days_to_check_in").cast("int")
    return known.groupBy("hotel_name", F.trunc("check_in", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("bookings"),
        F.avg(days).alias("mean_days"),
        F.min(days).alias("min_days"),
        *[F.percentile(days, p).alias(name) for p, name in ((0.25, "q1_days"), (0.5, "median_days"), (0.75, "q3_days"))],
        F.max(days).alias("max_days"),
    )


def refund_rate(purchases: DataFrame, refunds: DataFrame) -> DataFrame:
    """Refunds per purchase of every hotel with either; null without purchases."""
    both = purchases.select("hotel_name", F.lit(1).alias("p"), F.lit(0).alias("r")).union(
        refunds.select("hotel_name", F.lit(0), F.lit(1)))
    counts = both.filter(F.col("hotel_name").isNotNull()).groupBy("hotel_name").agg(
        F.sum("p").alias("purchases"), F.sum("r").alias("refunds"))
    return counts.withColumn("refund_rate", F.try_divide("refunds", "purchases"))


def monthly_checkin_demand(facts: DataFrame) -> DataFrame:
    """Rows per fact and check-in month (first day), with an English 'Mon yyyy' label."""
    # Rows without a check-in fall into a null month with a count of 0 and are
    # dropped after the aggregate; filtering them first would push the filter
    # below the projection that parses the dates and repeat the parsing.
    per_month = facts.groupBy("fact", F.trunc("check_in", "MM").alias("month")).agg(
        F.count("check_in").alias("rows")
    )
    return per_month.filter(F.col("rows") > 0).select(
        "fact", "month", F.date_format("month", "MMM yyyy").alias("month_label"), "rows"
    )


def daily_stay_demand(facts: DataFrame) -> DataFrame:
    """Stays covering each day, per fact, from +1/-1 deltas at stay boundaries.

    A stay adds +1 on check-in and -1 the day after check-out; for cart adds
    and failed searches the event's own day, when inside the stay, is taken
    out again (-1 that day, +1 the next).  The deltas are summed per fact and
    day - a table bounded by the calendar span, not by the number of stays -
    and a running sum over it gives the daily counts, so no stay is expanded
    into one row per night.
    """
    # Validity is folded into the delta values rather than filtered first: a
    # filter on the stay dates would be pushed below the projection that
    # parses them and repeat the JSON parsing per row.
    valid = (
        F.col("check_in").isNotNull() & F.col("check_out").isNotNull() & (F.col("check_in") <= F.col("check_out"))
    )
    skips = F.col("fact") != F.lit("purchase")
    inside = (
        valid & skips & F.col("event_date").isNotNull()
        & (F.col("event_date") >= F.col("check_in")) & (F.col("event_date") <= F.col("check_out"))
    )
    one = F.when(valid, F.lit(1)).otherwise(F.lit(0))
    deltas = facts.select(
        "fact",
        F.explode(
            F.array(
                F.struct(F.col("check_in").alias("day"), one.alias("d")),
                F.struct(F.date_add("check_out", 1).alias("day"), (-one).alias("d")),
                F.struct(F.col("event_date").alias("day"), F.when(inside, F.lit(-1)).otherwise(F.lit(0)).alias("d")),
                F.struct(F.date_add("event_date", 1).alias("day"), F.when(inside, F.lit(1)).otherwise(F.lit(0)).alias("d")),
            )
        ).alias("x"),
    ).select("fact", "x.day", "x.d").filter(F.col("d") != 0)
    per_day = deltas.groupBy("fact", "day").agg(F.sum("d").alias("d"))
    w = Window.partitionBy("fact").orderBy("day")
    runs = per_day.select(
        "fact", "day",
        F.sum("d").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("stays"),
        F.lead("day").over(w).alias("_next"),
    ).filter((F.col("stays") > 0) & F.col("_next").isNotNull())
    return runs.select(
        "fact",
        F.explode(F.sequence(F.col("day"), F.date_sub("_next", 1))).alias("day"),
        F.col("stays").cast("long").alias("stays"),
    )


def demand_calendar(daily: DataFrame, year: int = 2025, facts: Sequence[str] = FACTS) -> DataFrame:
    """Zero-filled daily stays for every day of ``year``, laid out as Monday-first month calendars."""
    spark = daily.sparkSession
    start, end = dt.date(year, 1, 1), dt.date(year, 12, 31)
    spine = spark.createDataFrame([(f,) for f in facts], "fact string").select(
        "fact", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date")
    )
    joined = spine.join(daily.withColumnRenamed("day", "date"), ["fact", "date"], "left")
    weekday = lambda d: (F.dayofweek(d) + 5) % 7  # Monday 0 ... Sunday 6
    first = F.trunc("date", "MM")
    return joined.select(
        "fact", "date",
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"),
        weekday(F.col("date")).alias("weekday"),
        F.floor((F.dayofmonth("date") - 1 + weekday(first)) / 7).cast("int").alias("week_row"),
        F.coalesce(F.col("stays"), F.lit(0)).cast("long").alias("stays"),
    )


# ---------------------------------------------------------------- distributions

def _long_metrics(df: DataFrame, ids: Sequence[str], metrics: Sequence[str]) -> DataFrame:
    cast = df.select(*ids, *[F.col(m).cast("double").alias(m) for m in metrics])
    return cast.unpivot(list(ids), list(metrics), "metric", "value")


def box_stats(df: DataFrame, group: str, metrics: Sequence[str] = BOX_METRICS) -> DataFrame:
    """Quartiles (linear interpolation), 1.5 IQR whiskers and outlier counts per metric and group."""
    long = _long_metrics(df, [group], metrics)
    q = exact_quantiles(long, ["metric", group], "value", [0.25, 0.5, 0.75]).select(
        "metric", group, "n", F.col("q_0").alias("q1"), F.col("q_1").alias("median"), F.col("q_2").alias("q3")
    )
    fences = q.select(
        "metric", group,
        (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_lo"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_hi"),
    )
    # One row per metric and group: a bounded broadcast.
    tails = long.filter(F.col("value").isNotNull()).join(F.broadcast(fences), ["metric", group]).groupBy(
        "metric", group
    ).agg(
        F.min(F.when(F.col("value") >= F.col("_lo"), F.col("value"))).alias("whisker_low"),
        F.max(F.when(F.col("value") <= F.col("_hi"), F.col("value"))).alias("whisker_high"),
        F.count_if((F.col("value") < F.col("_lo")) | (F.col("value") > F.col("_hi"))).alias("outliers"),
    )
    return q.join(tails, ["metric", group]).select(
        "metric", group, "n", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers"
    )


def approx_quantiles(df: DataFrame, group: str, metrics: Sequence[str] = BOX_METRICS,
                     accuracy: int = 10000) -> DataFrame:
    """Quartiles from Spark's mergeable quantile sketch (rank error about 1/accuracy)."""
    long = _long_metrics(df, [group], metrics).filter(F.col("value").isNotNull())
    q = long.groupBy("metric", group).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    return q.select("metric", group, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                    F.col("_q")[2].alias("q3"))


def table_profile(df: DataFrame) -> DataFrame:
    """Rows, Spark type name and non-null count of every column, in column order."""
    spark = df.sparkSession
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("_total"), *[F.count(F.col(f"`{f.name}`")).alias(f"c{i}")
                                                          for i, f in enumerate(fields)])
    long = counts.unpivot(["_total"], [f"c{i}" for i in range(len(fields))], "_key", "non_null")
    meta = spark.createDataFrame(
        [(f"c{i}", i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(fields)],
        "_key string, position int, column_name string, data_type string",
    )
    return long.join(F.broadcast(meta), "_key").select(
        "position", "column_name", "data_type", F.col("_total").alias("total_rows"),
        F.col("non_null").cast("long").alias("non_null"),
    )


def spread_over_months(stays: DataFrame) -> DataFrame:
    """Nights, revenue and refunds of ``stays`` per hotel and month of stay; each price is spread evenly over its nights.

    Every stay must have a hotel and a night.  It becomes one row per month, not per night.
    """
    last_night = F.date_sub("check_out", 1)
    months = F.sequence(F.trunc("check_in", "MM"), F.trunc(last_night, "MM"), F.expr("INTERVAL 1 MONTH"))
    parts = stays.withColumn("month", F.explode(months))
    nights = F.datediff(F.least("check_out", F.add_months("month", 1)), F.greatest("check_in", "month")).cast("long")
    parts = parts.withColumn("nights", nights).withColumn("share", F.col("price") * F.col("nights") / F.col("total_nights"))

    def total(name: str, column: str):
        return F.sum(F.when(F.col("event_name") == name, F.col(column)).otherwise(0))

    return parts.groupBy("hotel_name", "month").agg(
        total("purchase", "nights").alias("nights"), total("purchase", "share").alias("revenue"), total("refund", "share").alias("refunded"))
