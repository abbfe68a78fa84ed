"""Visitor profiles: one row per visitor from all of the visitor's events.

A profile is a single ``groupBy(user_pseudo_id)`` aggregate: dominant
geography and device (``mode`` with the smallest value on ties), key-event
flags, activity counters, the largest time since first touch and the first
and last event dates.  Every aggregate is mergeable, so Spark combines rows
map-side and a visitor with millions of rows still costs one partial row
per map task.  The key-event cohort is a filter on the same aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions import columns as C
from .events import USER, activity_counters, identified, with_row_fields


def dominant(column: Column) -> Column:
    """Most frequent non-null value, the smallest on ties; 'Unknown' if none."""
    return F.coalesce(F.mode(column, deterministic=True), F.lit(C.UNKNOWN))


def dominant_city() -> Column:
    """Most frequent city unless it is empty or blank; else the earliest
    non-null, non-empty city by event time (the smaller on ties); else 'Unknown'."""
    top = F.mode(F.col("city"), deterministic=True)
    earliest = F.expr(
        "min_by(city, named_struct('ts', event_timestamp, 'city', city)) "
        "FILTER (WHERE city IS NOT NULL AND city <> '')"
    )
    return F.when(top.isNotNull() & ~top.rlike(r"^\s*$"), top).otherwise(
        F.coalesce(earliest, F.lit(C.UNKNOWN))
    )


def profile_aggregates() -> list[Column]:
    device = F.when(F.col("device_category") == "None", F.lit(C.UNKNOWN)).otherwise(
        F.col("device_category")
    )
    aggs = [
        dominant_city().alias("city"),
        dominant(F.col("country")).alias("country"),
        dominant(device).alias("device_category"),
        dominant(F.coalesce(F.col("brand"), F.lit(C.UNKNOWN))).alias("brand"),
    ]
    aggs += [F.bool_or(C.name_is(name)).alias(column) for column, name in C.EVENT_FLAGS]
    aggs += activity_counters()
    aggs += [
        F.max("seconds_since_first_touch").alias("seconds_since_first_touch"),
        C.compact_date(F.min("event_date")).alias("first_event_date"),
        C.compact_date(F.max("event_date")).alias("last_event_date"),
        F.count_if(C.is_key_event()).alias("key_events"),
    ]
    return aggs


def _profiles(events: DataFrame) -> DataFrame:
    rows = with_row_fields(identified(events)).select(
        USER, "event_name", "event_date", "event_timestamp", "seconds_since_first_touch",
        "city", "country", "device_category", "brand",
    )
    return rows.groupBy(USER).agg(*profile_aggregates())


def build_visitor_profiles(events: DataFrame) -> DataFrame:
    """Profiles of every identified visitor, with or without key events."""
    return _profiles(events).select(*schemas.USER_COLUMNS)


def build_users(events: DataFrame) -> DataFrame:
    """Profiles of the key-event cohort: the stored user table."""
    return _profiles(events).filter(F.col("key_events") > 0).select(*schemas.USER_COLUMNS)
