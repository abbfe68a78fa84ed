"""Keep the user table current from a stream of raw events.

The stream is aggregated per visitor with the same mergeable profile
aggregate as the batch builder (dominant values, flags, counters, dates),
held in Spark's state store, so every row of a visitor counts however late
it arrives and whether or not it came before the visitor's first key event;
no watermark is set, so nothing is dropped as late.  Each micro-batch emits
the visitors whose profile changed (update mode); the sink keeps the
key-event cohort and writes those rows as one committed change set per
batch id.  A replayed batch id finds its change set committed and is
skipped, so restarts neither lose nor double-count rows.

The stored table is read by merging the change sets: for every visitor the
row of the newest batch wins (merge on read, so an upsert costs only the
changed rows).
"""

from __future__ import annotations

from typing import Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators.events import USER, identified, with_row_fields
from ..operators.profiles import profile_aggregates
from ..sources.store import SnapshotStore

BATCH = "_batch"


def profile_stream(events: DataFrame) -> DataFrame:
    """Streaming per-visitor profile aggregate (with the key-event count)."""
    rows = with_row_fields(identified(events)).select(
        USER, "event_name", "event_date", "event_timestamp", "seconds_since_first_touch",
        "city", "country", "device_category", "brand",
    )
    return rows.groupBy(USER).agg(*profile_aggregates())


def batch_label(batch_id: int) -> str:
    return f"batch-{batch_id:012d}"


def upsert_batch(store: SnapshotStore, changed: DataFrame, batch_id: int) -> None:
    """Commit the cohort rows of one micro-batch as a change set (idempotent per batch id)."""
    label = batch_label(batch_id)
    if store.latest(at_label=label) is not None:
        return
    snap = store.begin(label)
    rows = changed.filter(F.col("key_events") > 0).select(*schemas.USER_COLUMNS).withColumn(
        BATCH, F.lit(batch_id).cast("long"))
    snap.write("changes", rows)
    snap.commit()


def current_users(store: SnapshotStore) -> DataFrame:
    """The user table: for each visitor the row from the newest committed change set."""
    paths = [r["path"] for r in store.manifests().select("path").distinct().collect()]
    if not paths:
        return store.spark.createDataFrame([], schemas.USERS)
    changes = store.spark.read.parquet(*[f"{path}/changes" for path in paths])
    latest = changes.groupBy(USER).agg(F.max_by(F.struct(*schemas.USER_COLUMNS), F.col(BATCH)).alias("r"))
    return latest.select("r.*").select(*schemas.USER_COLUMNS)


def start(
    events: DataFrame,
    store: SnapshotStore,
    checkpoint: str,
    trigger: Optional[dict] = None,
):
    """Start the streaming upsert; returns the running query."""
    writer = (
        profile_stream(events).writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: upsert_batch(store, df, batch_id))
    )
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()
