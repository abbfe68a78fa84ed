"""Reading rows that Spark has grouped and sorted, without holding a whole group in memory."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame


def grouped_and_sorted(df: DataFrame, key: str, *order: Column | str) -> DataFrame:
    """All rows of a ``key`` in one partition, next to each other and sorted by ``order``."""
    return df.repartition(key).sortWithinPartitions(key, *order)


def rows_of(batches: Iterable[pa.RecordBatch], size: int = 512) -> Iterator[tuple]:
    """The rows of Arrow batches as tuples, ``size`` of them at a time in memory."""
    for batch in batches:
        for at in range(0, len(batch), size):
            yield from zip(*(column.to_pylist() for column in batch.slice(at, size).columns), strict=True)


def batches_of(rows: Iterable[tuple], schema: pa.Schema, size: int = 512) -> Iterator[pa.RecordBatch]:
    """Arrow batches of ``size`` rows each."""
    waiting = []
    for row in rows:
        waiting.append(row)
        if len(waiting) == size:
            yield _batch(waiting, schema)
            waiting = []
    if waiting:
        yield _batch(waiting, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)
