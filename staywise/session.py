"""Session settings the jobs are designed for.

``configure`` applies the settings a production session should carry: UTC
session time zone (event times are epoch microseconds in UTC), adaptive
query execution with skew-join splitting (one visitor can own a large share
of all rows), coalescing of small shuffle partitions, and stream state on disk.  It never
overrides a checkpoint folder the cluster already names.
"""

from __future__ import annotations

from typing import Optional

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streamed profiles keep a row per visitor, which may not fit in executor memory.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(spark: SparkSession, checkpoint_dir: Optional[str] = None) -> SparkSession:
    """Apply RECOMMENDED; set ``checkpoint_dir`` only when the session has none."""
    for key, value in RECOMMENDED.items():
        spark.conf.set(key, value)
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not current and checkpoint_dir:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
