"""Price-index jobs: load with quarantine and upsert, labels, factors, refetch window."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from tallyfold.io import append_missing, read_current, state_root, table, work_path, write_next
from tallyfold.operators import cpi as cpi_ops
from tallyfold.schemas import CPI_INDEX

# The stored index keeps the fetch time of each row, so a later fetch wins.
STORED_INDEX = StructType(CPI_INDEX.fields + [StructField("fetched_at", TimestampNTZType(), True)])
INDEX_COLUMNS = [f.name for f in CPI_INDEX.fields]


def upsert_points(spark: SparkSession, points: DataFrame, root: str, quarantine: str) -> DataFrame:
    """Load one batch of landed points into the stored index under ``root``.

    Rejected points are added to ``quarantine``, each once; accepted ones are merged
    with the current stored index by key, the latest ``fetched_at`` winning,
    and the merge is written as the next version. Re-running with the same
    points writes an identical state.
    """
    append_missing(cpi_ops.rejects(points), quarantine, ["series_id", "year", "period", "fetched_at"])
    incoming = cpi_ops.flatten(points)
    stored = read_current(spark, root, STORED_INDEX)
    both = incoming if stored is None else stored.unionByName(incoming)
    merged = cpi_ops.latest_per_key(both, cpi_ops.INDEX_KEYS, "fetched_at", ["value", "footnotes"])
    return write_next(merged.select(*STORED_INDEX.fieldNames()), root)


def cpi_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten landed points into the stored monthly index (upsert, quarantine)."""
    points = table(spark, data_dir, "cpi_point")
    root = state_root(spark, "cpi_index", data_dir)
    quarantine = work_path(spark, "quarantine", "cpi_point", root.rsplit("/", 1)[-1])
    return upsert_points(spark, points, root, quarantine).select(*INDEX_COLUMNS)


def cpi_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed points the load refuses, with the first failed rule."""
    return cpi_ops.rejects(table(spark, data_dir, "cpi_point"))


def cpi_refetch_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area, the year from which series must be fetched again."""
    return cpi_ops.refetch_window(cpi_ops.load_index(table(spark, data_dir, "cpi_point")), dt.date(2022, 12, 15))


def labelled_cpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored index with area and item names."""
    return cpi_ops.label(cpi_ops.load_index(table(spark, data_dir, "cpi_point")), table(spark, data_dir, "cpi_code"))


def cpi_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual change of every series against the same month a year earlier."""
    return cpi_ops.year_over_year(cpi_ops.load_index(table(spark, data_dir, "cpi_point")))


def load_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed lookups (series dictionary and category groups) as one long table.

    Codes stay text, so leading zeros survive (area ``0000`` is not 0). The
    result has a ``seed`` column naming the lookup each row comes from.
    """
    codes = table(spark, data_dir, "cpi_code").select(
        F.lit("cpi_code").alias("seed"),
        "code_kind",
        "code",
        "name",
        "display_level",
        "selectable",
        "sort_sequence",
        F.lit(None).cast("string").alias("category_group"),
    )
    groups = table(spark, data_dir, "category_group_map").select(
        F.lit("category_group_map").alias("seed"),
        F.lit(None).cast("string").alias("code_kind"),
        F.lit(None).cast("string").alias("code"),
        "name",
        F.lit(None).cast("int").alias("display_level"),
        F.lit(None).cast("string").alias("selectable"),
        F.lit(None).cast("int").alias("sort_sequence"),
        "category_group",
    )
    return codes.unionByName(groups)
