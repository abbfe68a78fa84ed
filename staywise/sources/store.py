"""A snapshot store for the published tables on any Hadoop-compatible file system.

A snapshot is a folder of Parquet tables plus a one-row manifest written
*after* every table is complete.  Readers only ever open snapshots that have
a manifest, so a run that fails half-way leaves the previous snapshot in
force and its partial folder unread; nothing is overwritten or deleted.
Every attempt writes to a fresh folder, which makes a rerun of the same
logical run (``label``) safe: the newest committed attempt wins.

The store also serves as the lineage cut for multi-stage jobs: tables are
materialised under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never a machine-local temporary folder.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from dataclasses import dataclass
from typing import Optional

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("store", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("attempt", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("tables", T.ArrayType(T.StringType())),
        T.StructField("committed_at", T.TimestampType()),
    ]
)


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for checkpoints and tables"
        )
    return root


@dataclass
class Snapshot:
    store: "SnapshotStore"
    label: str
    attempt: str
    path: str
    tables: tuple = ()

    def table_path(self, name: str) -> str:
        return os.path.join(self.path, name)

    def write(self, name: str, df: DataFrame, partition_by: Optional[list] = None) -> DataFrame:
        """Write one table into this snapshot and return it read back from storage."""
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.table_path(name))
        self.tables = tuple(self.tables) + (name,)
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        return self.store.spark.read.parquet(self.table_path(name))

    def commit(self) -> "Snapshot":
        """Publish the snapshot: write its manifest last, atomically per file."""
        spark = self.store.spark
        row = (self.store.name, self.label, self.attempt, self.path, list(self.tables),
               dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
        manifest = spark.createDataFrame([row], MANIFEST_SCHEMA)
        manifest.coalesce(1).write.mode("errorifexists").json(
            os.path.join(self.store.manifest_dir, f"{self.label}__{self.attempt}")
        )
        return self


class SnapshotStore:
    """Committed snapshots of a named set of tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str, name: str = "tables"):
        self.spark = spark
        self.root = root
        self.name = name
        self.manifest_dir = os.path.join(root, "_manifests")

    def begin(self, label: str) -> Snapshot:
        attempt = uuid.uuid4().hex
        return Snapshot(self, label, attempt, os.path.join(self.root, "snapshots", label, attempt))

    def manifests(self) -> DataFrame:
        """One row per committed attempt (empty when nothing was committed)."""
        try:
            return self.spark.read.schema(MANIFEST_SCHEMA).json(os.path.join(self.manifest_dir, "*"))
        except AnalysisException:
            return self.spark.createDataFrame([], MANIFEST_SCHEMA)

    def latest(self, before_label: Optional[str] = None, at_label: Optional[str] = None) -> Optional[Snapshot]:
        """The newest committed snapshot, optionally with a label below or equal to a bound."""
        m = self.manifests()
        if before_label is not None:
            m = m.filter(F.col("label") < F.lit(before_label))
        if at_label is not None:
            m = m.filter(F.col("label") == F.lit(at_label))
        top = m.orderBy(F.col("label").desc(), F.col("committed_at").desc(), F.col("attempt")).limit(1).collect()
        if not top:
            return None
        r = top[0]
        return Snapshot(self, r["label"], r["attempt"], r["path"], tuple(r["tables"] or ()))

    def committed_labels(self) -> list:
        """Distinct committed labels, ascending (small: one per run)."""
        return [r["label"] for r in self.manifests().select("label").distinct().orderBy("label").collect()]


def scratch_store(spark: SparkSession, purpose: str, root: Optional[str] = None) -> SnapshotStore:
    """A store in a fresh folder under the shared root (or ``root`` when given)."""
    base = root or shared_root(spark)
    return SnapshotStore(spark, os.path.join(base, "staywise", purpose, uuid.uuid4().hex), purpose)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh folder under the shared root and read back.

    Several readers then share one computation, and a join sees a plain scan,
    whose crowded partitions Spark can split.
    """
    return scratch_store(df.sparkSession, "work").begin(name).write(name, df)
