"""Reading the clickstream export and the site configuration tables.

The export is a folder of Parquet tables (``web_events``, ``hotel_hosts``,
``hotel_aliases``, ``funnel_steps``) or, for the event table, a JDBC source.
Every read uses a declared schema; nothing is inferred, so column pruning and
predicate pushdown reach the scan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from typing import Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas

EVENTS_TABLE = "web_events"
SESSION_EVENTS_TABLE = "session_events"
HOSTS_TABLE = "hotel_hosts"
ALIASES_TABLE = "hotel_aliases"
FUNNEL_TABLE = "funnel_steps"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """Raw events from Parquet with the declared nine-column schema."""
    return spark.read.schema(schemas.RAW_EVENTS).parquet(path)


def read_events_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    *,
    partition_column: str = "event_timestamp",
    lower_bound: Optional[int] = None,
    upper_bound: Optional[int] = None,
    num_partitions: int = 64,
    properties: Optional[dict] = None,
) -> DataFrame:
    """Raw events from a database table, read in parallel ranges of event time.

    ``lower_bound``/``upper_bound`` are epoch microseconds; when both are given
    the read is split into ``num_partitions`` range queries on
    ``partition_column`` so no single connection carries the whole table.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if lower_bound is not None and upper_bound is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    df = reader.load()
    return df.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.RAW_EVENTS.fields]
    )


def read_hotel_hosts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.HOTEL_HOSTS).parquet(path)


def read_hotel_aliases(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.HOTEL_ALIASES).parquet(path)


def read_funnel_steps(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(
        F.col("step_no").cast("long").alias("step_no"), F.col("event_name").cast("string")
    )


@dataclass(frozen=True)
class Export:
    """The tables of one export folder, read lazily."""

    spark: SparkSession
    data_dir: str

    @property
    def events(self) -> DataFrame:
        return read_events(self.spark, table_path(self.data_dir, EVENTS_TABLE))

    @property
    def session_events(self) -> DataFrame:
        """Events of the booking engine that keeps one session id for a whole visit."""
        return self.spark.read.schema(schemas.SESSION_EVENTS).parquet(table_path(self.data_dir, SESSION_EVENTS_TABLE))

    @property
    def hotel_hosts(self) -> DataFrame:
        return read_hotel_hosts(self.spark, table_path(self.data_dir, HOSTS_TABLE))

    @property
    def hotel_aliases(self) -> DataFrame:
        return read_hotel_aliases(self.spark, table_path(self.data_dir, ALIASES_TABLE))

    @property
    def funnel_steps(self) -> DataFrame:
        return read_funnel_steps(self.spark, table_path(self.data_dir, FUNNEL_TABLE))


def open_export(spark: SparkSession, data_dir: str) -> Export:
    return Export(spark, data_dir)


def read_event_stream(
    spark: SparkSession,
    folder: str,
    file_glob: Optional[str] = None,
    max_files_per_trigger: Optional[int] = None,
) -> DataFrame:
    """Raw events as a stream of the Parquet files arriving in ``folder`` (oldest first).

    ``file_glob`` restricts the files read (for a folder that also holds
    other tables); ``max_files_per_trigger`` bounds each micro-batch.
    """
    reader = spark.readStream.schema(schemas.RAW_EVENTS).option("latestFirst", "false")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
