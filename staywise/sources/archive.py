"""The raw event export without repeated rows, split by day, so that daily jobs read one day only."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions import columns as C
from .store import SnapshotStore, written

EVENTS, LABEL = "events", "event_days"
#: An event takes about 4 KB of memory while repeats are dropped.
ROWS_PER_FILE = 125_000


def write_days(events: DataFrame, store: SnapshotStore, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Publish ``events`` without repeats, split by UTC day; returns the rows read and written of each day.

    Rows that agree in all columns are one event; null equals null.  Tasks take
    ranges of days and of a hash of the rows, with about ``rows_per_file`` rows
    each however many there are in all, and drop repeats there.  A row that was
    exported very often is held once.  The table published before stays in
    force until the new one is complete.
    """
    dated = events.select(*schemas.RAW_EVENT_COLUMNS, C.utc_day(F.col("event_timestamp")).alias("event_day"))
    days = written(dated.groupBy("event_day").agg(F.count("*").alias("rows_in")), "days")
    rows = days.agg(F.sum("rows_in")).first()[0] or 0
    tasks = max(events.sparkSession.sparkContext.defaultParallelism, -(-rows // rows_per_file))
    hashed = dated.withColumn("_hash", F.xxhash64(*schemas.RAW_EVENT_COLUMNS))
    once = hashed.repartitionByRange(tasks, "event_day", "_hash").distinct().drop("_hash")
    snapshot = store.begin(LABEL)
    kept = snapshot.write(EVENTS, once, partition_by=["event_day"])
    snapshot.commit()
    return days.join(kept.groupBy("event_day").agg(F.count("*").alias("rows_written")), "event_day")


def read_days(store: SnapshotStore, first: dt.date, last: dt.date) -> DataFrame:
    """Events from ``first`` to ``last`` as last published; only the files of these days are read."""
    kept = store.latest(at_label=LABEL).read(EVENTS)
    return kept.filter(F.col("event_day").between(F.lit(first), F.lit(last))).select(*schemas.RAW_EVENT_COLUMNS)
