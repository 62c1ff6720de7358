"""Reading input tables and stepping through Arrow batches for the operators here."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def read(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """One Parquet table of ``sf_dir``; the path goes to Spark's reader as it is given."""
    return spark.read.parquet(os.path.join(sf_dir, f"{name}.parquet"))


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` has about ``limit`` bytes in each, or a single longer row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        per_row = max(1, batch.column(batch.schema.get_field_index(column)).nbytes // batch.num_rows)
        step = max(1, limit // per_row)
        for i in range(0, batch.num_rows, step):
            yield batch.slice(i, step)
