"""Export-folder jobs that run the streaming upserts to completion.

The export's ``web_events`` table, one file or a folder of part files, is read
as a stream (available-now trigger), the stored tables are kept under a fresh folder of the shared
checkpoint location, and the final tables are returned.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..sources.export import EVENTS_TABLE, open_export, read_event_stream, table_path
from ..sources.store import scratch_store
from ..streaming import facts, profiles


def _events(spark: SparkSession, data_dir: str, files_per_batch: int) -> DataFrame:
    """The event table as a stream; Spark streams folders, so a single file is picked out of its folder by name."""
    table = table_path(data_dir, EVENTS_TABLE)
    path = spark._jvm.org.apache.hadoop.fs.Path(table)
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return read_event_stream(spark, table, max_files_per_trigger=files_per_batch)
    return read_event_stream(spark, data_dir, file_glob=f"{EVENTS_TABLE}*.parquet", max_files_per_trigger=files_per_batch)


def stream_user_profiles(spark: SparkSession, data_dir: str, files_per_batch: int = 100) -> DataFrame:
    store = scratch_store(spark, "stream_user_profiles")
    query = profiles.start(_events(spark, data_dir, files_per_batch), store, os.path.join(store.root, "_checkpoint"))
    query.awaitTermination()
    return profiles.current_users(store)


def stream_booking_facts(spark: SparkSession, data_dir: str, files_per_batch: int = 100) -> DataFrame:
    store = scratch_store(spark, "stream_booking_facts")
    hosts = open_export(spark, data_dir).hotel_hosts
    query = facts.start(_events(spark, data_dir, files_per_batch), hosts, store, os.path.join(store.root, "_checkpoint"))
    query.awaitTermination()
    return facts.stacked_facts(store)
