"""Append booking facts to their tables as raw events stream in.

Fact rows depend only on their own event, so the stream is stateless: each
micro-batch is filtered to the three fact event names, flattened by the
batch builders and written as one committed snapshot per batch id holding
the purchases, cart-add and no-availability rows of that batch.  A replayed
batch id is skipped, so no row is lost or doubled across restarts, and
repeated input rows stay repeated.
"""

from __future__ import annotations

from typing import Optional

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..operators import bookings
from ..sources.store import SnapshotStore

TABLES = {
    "purchases": ("purchase", bookings.build_purchases),
    "cart_adds": ("add_to_cart", bookings.build_cart_adds),
    "no_availability": ("no_availability", bookings.build_no_availability),
}


def append_batch(store: SnapshotStore, batch: DataFrame, hotel_hosts: DataFrame, batch_id: int) -> None:
    label = f"batch-{batch_id:012d}"
    if store.latest(at_label=label) is not None:
        return
    snap = store.begin(label)
    rows = batch.filter(F.col("event_name").isin(*[n for n, _ in TABLES.values()])).persist()
    try:
        for table, (_, build) in TABLES.items():
            snap.write(table, build(rows, hotel_hosts))
    finally:
        rows.unpersist()
    snap.commit()


def fact_tables(store: SnapshotStore) -> dict:
    """Each fact table as the union of its committed batches."""
    spark = store.spark
    paths = [r["path"] for r in store.manifests().select("path").distinct().collect()]
    out = {}
    for table in TABLES:
        out[table] = spark.read.parquet(*[f"{p}/{table}" for p in paths]) if paths else None
    return out


def stacked_facts(store: SnapshotStore) -> DataFrame:
    """All fact rows tagged with ``fact``; price is null outside purchases."""
    spark = store.spark
    parts = []
    for table, df in fact_tables(store).items():
        if df is not None:
            parts.append(df.withColumn("fact", F.lit(TABLES[table][0])))
    if not parts:
        return spark.createDataFrame([], ", ".join(f"{c} string" for c in schemas.FACT_COLUMNS))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out.select(*schemas.FACT_COLUMNS)


def start(events: DataFrame, hotel_hosts: DataFrame, store: SnapshotStore, checkpoint: str,
          trigger: Optional[dict] = None):
    writer = (
        events.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: append_batch(store, df, hotel_hosts, batch_id))
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()
