"""Which marketing source brought the visitors who booked."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import records as R
from ..sources.store import written
from .events import USER, identified

HOUR = 3_600_000_000
DIRECT = "(direct)"
DECIMAL = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def latest_before(rows: DataFrame, value: str) -> DataFrame:
    """Fill null ``value``s with the visitor's latest one at or before the row's time ``at``.

    Hours are searched on their own, and what the hours before left behind
    comes from a table with one row per visitor and hour.  So no task sorts the
    whole history of a visitor who owns a large share of all rows.
    """
    rows = written(rows.withColumn("hour", F.floor(F.col("at") / HOUR)), "timeline")
    # Where times are equal, rows with a value come first.
    within = Window.partitionBy(USER, "hour").orderBy("at", F.col(value).isNull())
    newest = F.max_by(value, "at").alias("newest")
    hours = rows.filter(F.col(value).isNotNull()).groupBy(USER, "hour").agg(newest)
    hours = rows.select(USER, "hour").distinct().join(hours, [USER, "hour"], "left")
    earlier = Window.partitionBy(USER).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    left = hours.select(USER, "hour", F.last("newest", ignorenulls=True).over(earlier).alias("left_behind"))
    filled = rows.withColumn("found", F.last(value, ignorenulls=True).over(within)).join(left, [USER, "hour"])
    return filled.withColumn(value, F.coalesce("found", "left_behind")).drop("hour", "found", "left_behind")


def attribute_bookings(events: DataFrame) -> DataFrame:
    """Bookings and their worth per marketing source that last brought the visitor; ``(direct)`` where none did.

    A source is the ``utm_source`` of a page address.  A booking is a visitor's
    transaction id, however often its confirmation page was loaded; it counts
    at its earliest time and with its highest value.
    """
    rows = identified(events).select(USER, "event_name", F.col("event_timestamp").alias("at"), R.param_entries(R.parse_params(F.col("event_params"))).alias("_params"))
    named = {"page": "page_location", "booking": "transaction_id", "value": "value"}
    rows = rows.select(USER, "event_name", "at", *[R.cleaned_param(F.col("_params"), key).alias(name) for name, key in named.items()])
    source = F.lower(F.regexp_extract("page", "utm_source=([^&#]*)", 1))
    rows = rows.select(
        USER, "at", F.when(source != "", source).alias("source"), F.when(F.col("event_name") == "purchase", F.col("booking")).alias("booking"),
        F.when(F.col("value").rlike(DECIMAL), F.col("value").try_cast("double")).alias("worth"),
    )
    rows = written(rows.filter("source IS NOT NULL OR booking IS NOT NULL"), "touches_and_bookings")
    touches = rows.filter("source IS NOT NULL").groupBy(USER, "at").agg(F.min("source").alias("source"))
    bookings = rows.filter("booking IS NOT NULL").groupBy(USER, "booking").agg(F.min("at").alias("at"), F.coalesce(F.max("worth"), F.lit(0.0)).alias("worth"))
    credited = latest_before(touches.unionByName(bookings, allowMissingColumns=True), "source").filter("booking IS NOT NULL")
    by_source = credited.groupBy(F.coalesce("source", F.lit(DIRECT)).alias("source"))
    return by_source.agg(F.count("*").alias("bookings"), F.sum("worth").alias("revenue"))
