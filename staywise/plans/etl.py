"""Export-folder jobs for the event tables: ingest, cohort and the builders.

Each job takes a Spark session and a folder holding the export tables
(``web_events.parquet``, ``hotel_hosts.parquet``, ...) and returns a lazy
DataFrame; ``ingest_events``, ``compact_events`` and ``build_sessions`` also write
tables, into the shared checkpoint folder unless they are given another.
"""

from __future__ import annotations

import datetime as dt
from typing import Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators import bookings, events, profiles, sessions
from ..sources import archive
from ..sources.export import open_export
from ..sources.store import SnapshotStore, scratch_store, written


def ingest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw export once; write parsed events and quarantined rows.

    One pass writes a single table partitioned by ``status``: ``parsed``
    rows carry the typed fields, ``quarantined`` rows carry the raw text and
    the names of the columns that could not be read.  The parsed partition
    is returned, read back from storage.
    """
    raw = open_export(spark, data_dir).events
    parsed = events.ingest(raw)
    bad = F.size("failed_columns") > 0
    typed = [c for c in events.INGESTED_COLUMNS if c not in schemas.RAW_EVENT_COLUMNS]
    out = parsed.select(
        F.when(bad, F.lit("quarantined")).otherwise(F.lit("parsed")).alias("status"),
        *[F.col(c) for c in ("user_pseudo_id", "event_name", "event_timestamp")],
        *[F.when(~bad, F.col(c)).alias(c) for c in typed],
        *[F.when(bad, F.col(c)).alias(c) for c in schemas.RAW_EVENT_COLUMNS
          if c not in ("user_pseudo_id", "event_name", "event_timestamp")],
        F.when(bad, F.array_join("failed_columns", ",")).alias("failed_column"),
    )
    snapshot = scratch_store(spark, "ingest").begin("ingest")
    table = snapshot.write("events", out, partition_by=["status"])
    snapshot.commit()
    return table.filter(F.col("status") == "parsed").select(*events.INGESTED_COLUMNS)


def quarantined_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose JSON could not be read, with the failing column names."""
    parsed = events.ingest(open_export(spark, data_dir).events)
    return parsed.filter(F.size("failed_columns") > 0).select(
        *schemas.RAW_EVENT_COLUMNS, F.array_join("failed_columns", ",").alias("failed_column")
    )


def key_event_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.key_event_users(open_export(spark, data_dir).events)


def cohort_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.cohort_events(open_export(spark, data_dir).events)


def enrich_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.enrich_events(open_export(spark, data_dir).events)


def build_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.build_users(open_export(spark, data_dir).events)


def build_visitor_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.build_visitor_profiles(open_export(spark, data_dir).events)


def build_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    ex = open_export(spark, data_dir)
    return bookings.build_purchases(ex.events, ex.hotel_hosts)


def build_cart_adds(spark: SparkSession, data_dir: str) -> DataFrame:
    ex = open_export(spark, data_dir)
    return bookings.build_cart_adds(ex.events, ex.hotel_hosts)


def build_no_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    ex = open_export(spark, data_dir)
    return bookings.build_no_availability(ex.events, ex.hotel_hosts)


def build_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    return bookings.build_refunds(open_export(spark, data_dir).events)


def flatten_event_params(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.flatten_event_params(open_export(spark, data_dir).events)


def events_on_day(spark: SparkSession, data_dir: str, day: dt.date = dt.date(2025, 6, 30)) -> DataFrame:
    return events.events_on_day(open_export(spark, data_dir).events, day)


def touched_users(spark: SparkSession, data_dir: str, run_date: dt.date = dt.date(2025, 7, 1)) -> DataFrame:
    return events.touched_users(open_export(spark, data_dir).events, run_date)


def build_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table of visits, written and read back."""
    return written(sessions.build_sessions(open_export(spark, data_dir).session_events), "sessions")


def compact_events(spark: SparkSession, data_dir: str, store_dir: Optional[str] = None) -> DataFrame:
    """Publish the raw events without repeats, split by day; a rerun with the same ``store_dir`` replaces them."""
    store = SnapshotStore(spark, store_dir) if store_dir else scratch_store(spark, "event_days")
    return archive.write_days(open_export(spark, data_dir).events, store)
