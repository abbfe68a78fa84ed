"""Reading corpus tables and cutting lineage between the steps of a job."""

from __future__ import annotations

import gc
from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from staywise.sources.store import scratch_store

#: Folders written since the innermost function with temporary tables began.
_WRITTEN: ContextVar[list[str] | None] = ContextVar("written", default=None)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a corpus folder (one Parquet file or a folder of part files)."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the cluster's shared checkpoint folder and read it back.

    The rows then no longer depend on executors that may be lost, and a join
    on them sees a plain scan, whose crowded partitions Spark can split.
    """
    store = scratch_store(df.sparkSession, "corpus")
    if (written := _WRITTEN.get()) is not None:
        written.append(store.root)
    return store.begin(name).write(name, df)


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished jobs, which it keeps until their plans are collected as garbage."""
    gc.collect()
    spark._jvm.System.gc()


def with_temporary_tables(make: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Write the result of ``make`` and delete the tables that it staged and the files that it shuffled on the way to it."""

    @wraps(make)
    def run(*args, **kwargs) -> DataFrame:
        folders: list[str] = []
        outer = _WRITTEN.set(folders)
        try:
            found = make(*args, **kwargs)
            store = scratch_store(found.sparkSession, "corpus")
            result = store.begin(make.__name__).write(make.__name__, found)
        finally:
            _WRITTEN.reset(outer)
        if (written := _WRITTEN.get()) is not None:
            written.append(store.root)
        for folder in folders:
            path = found.sparkSession._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(found.sparkSession._jsc.hadoopConfiguration()).delete(path, True)
        spark = found.sparkSession
        del found
        release_shuffles(spark)
        return result

    return run
