"""Event-level operators: cohort selection, time slices and row enrichment.

The cohort is every identified visitor with at least one key event.  It is
found with one partially aggregated ``groupBy`` on the visitor id, which
copes with a visitor that owns a large share of all rows: each map task
ships one partial row per visitor, never the visitor's rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions import columns as C
from ..functions import records as R
from ..sources.store import written

USER = "user_pseudo_id"


def identified(events: DataFrame) -> DataFrame:
    """Events with a visitor id (cookieless pings dropped)."""
    return events.filter(F.col(USER).isNotNull())


def events_named(events: DataFrame, *names: str) -> DataFrame:
    """Events whose name equals one of ``names`` exactly."""
    return events.filter(F.col("event_name").isin(*names))


def key_event_users(events: DataFrame) -> DataFrame:
    """Distinct identified visitors with a key event and their key-event row count."""
    return (
        identified(events)
        .filter(F.col("event_name").isin(*C.KEY_EVENTS))  # a plain IN list reaches the scan
        .groupBy(USER)
        .agg(F.count(F.lit(1)).alias("key_events"))
    )


def cohort_events(events: DataFrame) -> DataFrame:
    """All raw rows (repeats kept) of visitors in the key-event cohort.

    The cohort is written first: Spark splits a crowded partition of a join
    only when both sides come straight from a shuffle, not from an aggregate.
    """
    cohort = written(key_event_users(events).select(USER), "cohort")
    return identified(events).join(cohort, USER, "left_semi").select(*schemas.RAW_EVENT_COLUMNS)


def micros_at(day: dt.date) -> int:
    """Epoch microseconds of ``day`` 00:00 UTC."""
    epoch = dt.date(1970, 1, 1)
    return (day - epoch).days * 86_400_000_000


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def events_between(events: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Events with ``start`` 00:00 UTC <= event time < ``end`` 00:00 UTC.

    The bounds compare the raw epoch column with literals, so the range is
    pushed into the Parquet scan (row-group skipping) and into JDBC queries.
    """
    lo, hi = micros_at(as_date(start)), micros_at(as_date(end))
    return events.filter((F.col("event_timestamp") >= F.lit(lo)) & (F.col("event_timestamp") < F.lit(hi)))


def events_before(events: DataFrame, end: dt.date) -> DataFrame:
    """Events strictly before ``end`` 00:00 UTC."""
    return events.filter(F.col("event_timestamp") < F.lit(micros_at(as_date(end))))


def events_on_day(events: DataFrame, day: dt.date) -> DataFrame:
    """Every raw row of one UTC day by event time (null visitors and repeats kept)."""
    day = as_date(day)
    return events_between(events, day, day + dt.timedelta(days=1))


def touched_users(events: DataFrame, run_date: dt.date) -> DataFrame:
    """Visitors with a key event on the UTC day before ``run_date``."""
    run_date = as_date(run_date)
    window = events_between(events, run_date - dt.timedelta(days=1), run_date)
    return key_event_users(window).select(USER)


def history_of(events: DataFrame, users: DataFrame) -> DataFrame:
    """All events of the given visitors (a semi-join; visitor ids never reach the Spark driver)."""
    return events.join(users.select(USER), USER, "left_semi")


def without_users(table: DataFrame, users: DataFrame) -> DataFrame:
    """Rows of ``table`` whose visitor is not among ``users``."""
    return table.join(users.select(USER), USER, "left_anti")


def with_row_fields(events: DataFrame) -> DataFrame:
    """Adds per-row derived fields: times, geography and device.

    ``event_time`` is the event time floored to the millisecond (UTC);
    ``seconds_since_first_touch`` is the floored difference to the first
    touch in seconds, 0 when the first touch is unknown; geo fields 0/1 give
    ``city``/``country`` and device fields 0/1 give ``device_category`` /
    ``brand`` (unreadable JSON or a missing field gives null for that record).
    """
    parsed = events.select(
        "*",
        R.parse_record(F.col("geo")).alias("_geo"),
        R.parse_record(F.col("device")).alias("_device"),
    )
    geo, device = R.record_fields(F.col("_geo")), R.record_fields(F.col("_device"))
    return parsed.select(
        *events.columns,
        C.event_time(F.col("event_timestamp")).alias("event_time"),
        C.seconds_between(F.col("event_timestamp"), F.col("user_first_touch_timestamp")).alias(
            "seconds_since_first_touch"
        ),
        R.field(geo, R.GEO_CITY).alias("city"),
        R.field(geo, R.GEO_COUNTRY).alias("country"),
        R.field(device, R.DEVICE_CATEGORY).alias("device_category"),
        R.field(device, R.DEVICE_BRAND).alias("brand"),
    )


def activity_counters() -> list[Column]:
    """Whole-history activity counters of a visitor, as aggregate expressions."""
    counters = [F.count_if(C.name_is(name)).alias(column) for column, name in C.ACTIVITY_COUNTERS]
    counters.append(F.count_if(C.counts_as_event()).alias("num_events"))
    return counters


ENRICHED_COLUMNS = [
    USER, "event_name", "event_date", "event_timestamp", "event_time", "seconds_since_first_touch",
    "city", "country", "device_category", "brand",
    "num_views", "num_clicks", "num_engagement", "num_scrolls", "num_events",
]


def enrich_events(events: DataFrame) -> DataFrame:
    """Cohort events with row fields and the visitor's whole-history counters.

    Counters and cohort membership come from one aggregate per visitor,
    joined back to the rows.  A window partitioned by visitor would put a
    heavy visitor's rows into one task; the aggregate is combined map-side
    and written, so that adaptive execution can split the hot side of the join.
    """
    rows = identified(events)
    per_user = (
        rows.groupBy(USER)
        .agg(F.count_if(C.is_key_event()).alias("key_events"), *activity_counters())
        .filter(F.col("key_events") > 0)
        .drop("key_events")
    )
    return with_row_fields(rows).join(written(per_user, "activity"), USER, "inner").select(*ENRICHED_COLUMNS)


def ingest(events: DataFrame) -> DataFrame:
    """Parse all four JSON columns once; adds ``failed_columns`` and typed fields.

    Rows whose geo, device, event_params or items text is present but not
    valid JSON get the names of those columns in ``failed_columns`` (empty
    array when all parse).  Typed fields of a failed row are left null.
    """
    parsed = events.select(
        *schemas.RAW_EVENT_COLUMNS,
        R.parse_record(F.col("geo")).alias("_geo"),
        R.parse_record(F.col("device")).alias("_device"),
        R.parse_params(F.col("event_params")).alias("_params"),
        R.parse_record_list(F.col("items")).alias("_items"),
    )
    geo, device = F.col("_geo"), F.col("_device")
    params, items = F.col("_params"), F.col("_items")
    failed = F.filter(
        F.array(
            *[F.when(R.is_unreadable(p), F.lit(name)) for name, p in
              (("geo", geo), ("device", device), ("event_params", params), ("items", items))]
        ),
        lambda x: x.isNotNull(),
    )
    geo_f, device_f = R.record_fields(geo), R.record_fields(device)
    item_records = R.records(items)
    return parsed.select(
        *schemas.RAW_EVENT_COLUMNS,
        failed.alias("failed_columns"),
        C.event_time(F.col("event_timestamp")).alias("event_time"),
        C.event_time(F.col("user_first_touch_timestamp")).alias("first_touch_time"),
        C.compact_date(F.col("event_date")).alias("event_date_local"),
        R.field(geo_f, R.GEO_CITY).alias("city"),
        R.field(geo_f, R.GEO_COUNTRY).alias("country"),
        R.field(device_f, R.DEVICE_CATEGORY).alias("device_category"),
        R.field(device_f, R.DEVICE_BRAND).alias("brand"),
        R.param_keys(params).alias("param_keys"),
        F.when(item_records.isNotNull(), F.size(item_records)).alias("item_count"),
    )


INGESTED_COLUMNS = [
    USER, "event_name", "event_timestamp", "event_time", "first_touch_time", "event_date_local",
    "city", "country", "device_category", "brand", "param_keys", "item_count",
]


def flatten_event_params(events: DataFrame) -> DataFrame:
    """One row per event and parameter entry, in entry order, repeats kept."""
    entries = R.param_entries(R.parse_params(F.col("event_params")))
    return events.select(
        USER, "event_name", "event_timestamp", F.posexplode(entries).alias("entry_no", "entry")
    ).select(
        USER,
        "event_name",
        "event_timestamp",
        F.col("entry_no").cast("int").alias("entry_no"),
        F.col("entry.key").alias("param_key"),
        F.col("entry.values").alias("param_values"),
    )
