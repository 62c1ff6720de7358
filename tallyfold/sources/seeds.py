"""Typed lookup files and entity snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tallyfold.functions.money import ntz_lit


def seed_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A UTF-8 CSV lookup with a header, read with its declared schema.

    Declared types keep codes as text (an area ``0000`` stays ``0000``);
    quoted fields may hold commas; malformed lines fail the read.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .csv(path)
    )


def entity_snapshot(records: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """A complete snapshot of one entity type, every row stamped with one load time."""
    return records.withColumn("last_modified", ntz_lit(loaded_at)).withColumn(
        "tombstone", F.lit(None).cast("timestamp_ntz")
    )


def read_snapshot(spark: SparkSession, path: str, schema: StructType, loaded_at: dt.datetime) -> DataFrame:
    """JSON-lines records of one entity type read with ``schema`` and stamped."""
    return entity_snapshot(spark.read.schema(schema).json(path), loaded_at)
