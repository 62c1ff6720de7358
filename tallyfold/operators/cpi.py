"""Price index: flatten landed points, reject malformed ones, derive factors."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.parsing import decimal_text
from tallyfold.io import bounded_broadcast

# Series ids are 'CUUR' + 4-character area + 1 to 10 character item code.
SERIES_PATTERN = r"^CUUR(.{4})(.{1,10})$"
PERIOD_PATTERN = r"^M(0[1-9]|1[0-2])$"
YEAR_PATTERN = r"^[0-9]{4}$"
INDEX_KEYS = ["date", "area_code", "item_code"]
DEFAULT_AREA = "0000"
DEFAULT_ITEM = "SA0"


def with_reject_reason(points: DataFrame) -> DataFrame:
    """Adds ``reason``: the first failed acceptance rule, NULL when accepted."""
    return points.withColumn(
        "reason",
        F.when(~F.coalesce(F.col("series_id").rlike(SERIES_PATTERN), F.lit(False)), F.lit("bad_series"))
        .when(~F.coalesce(F.col("period").rlike(PERIOD_PATTERN), F.lit(False)), F.lit("bad_period"))
        .when(~F.coalesce(F.col("year").rlike(YEAR_PATTERN), F.lit(False)), F.lit("bad_year"))
        .when(decimal_text("value").isNull(), F.lit("bad_value")),
    )


def rejects(points: DataFrame) -> DataFrame:
    """Landed points the load refuses, with the reason; repeats kept."""
    return with_reject_reason(points).where(F.col("reason").isNotNull()).select(
        "series_id", "year", "period", "value", "fetched_at", "reason"
    )


def flatten(points: DataFrame) -> DataFrame:
    """Accepted points as index rows, still one per landed point (with fetched_at)."""
    ok = with_reject_reason(points).where(F.col("reason").isNull())
    return ok.select(
        F.make_timestamp_ntz(
            F.col("year").cast("int"),
            F.substring("period", 2, 2).cast("int"),
            F.lit(1),
            F.lit(0),
            F.lit(0),
            F.lit(0),
        ).alias("date"),
        F.regexp_extract("series_id", SERIES_PATTERN, 1).alias("area_code"),
        F.regexp_extract("series_id", SERIES_PATTERN, 2).alias("item_code"),
        decimal_text("value").alias("value"),
        F.array_join(F.filter("footnotes", lambda x: x.isNotNull()), ",").alias("footnotes"),
        "fetched_at",
    )


def latest_per_key(rows: DataFrame, keys: list[str], order_col: str, values: list[str]) -> DataFrame:
    """One row per key: the values of the row with the largest ``order_col``.

    An aggregate (``max_by``) rather than a window, so it combines map-side
    before the shuffle and a hot key never lands whole in one task.
    """
    packed = F.struct(*[F.col(c) for c in values + [order_col]])
    return rows.groupBy(*keys).agg(F.max_by(packed, F.col(order_col)).alias("_v")).select(
        *keys, *[F.col(f"_v.{c}").alias(c) for c in values + [order_col]]
    )


def load_index(points: DataFrame) -> DataFrame:
    """The stored monthly index: per key, the latest fetched accepted point."""
    flat = flatten(points)
    return latest_per_key(flat, INDEX_KEYS, "fetched_at", ["value", "footnotes"]).select(
        *INDEX_KEYS, "value", "footnotes"
    )


def label(index: DataFrame, codes: DataFrame) -> DataFrame:
    """Adds ``area_name`` and ``item_name`` from the series dictionary (exact codes)."""
    d = bounded_broadcast(codes.select("code_kind", "code", "name").distinct())
    areas = d.where(F.col("code_kind") == "area").select(F.col("code").alias("area_code"), F.col("name").alias("area_name"))
    items = d.where(F.col("code_kind") == "item").select(F.col("code").alias("item_code"), F.col("name").alias("item_name"))
    return index.join(areas, "area_code", "left").join(items, "item_code", "left").select(
        *INDEX_KEYS, "value", "footnotes", "area_name", "item_name"
    )


def inflation_factors(index: DataFrame, area: str = DEFAULT_AREA, item: str = DEFAULT_ITEM) -> DataFrame:
    """Per month of one series: ``cpi`` and ``value = cpi / newest cpi``.

    The series has one row per month (a few hundred rows), so the newest
    value is read as a scalar and divided in.
    """
    series = index.where((F.col("area_code") == area) & (F.col("item_code") == item))
    newest = series.agg(F.max_by("value", "date").alias("v")).first()["v"]
    base = F.lit(newest).cast("decimal(10,2)") if newest is not None else F.lit(None).cast("decimal(10,2)")
    return series.select(
        F.col("date").alias("month"),
        F.col("value").alias("cpi"),
        F.when(base != 0, F.col("value").cast("double") / base.cast("double")).alias("value"),
    )


def refetch_window(index: DataFrame, as_of: dt.date = dt.date(2022, 12, 15)) -> DataFrame:
    """Per area: the earliest over items of each item's newest month, and whether
    it is the month before ``as_of`` (nothing to fetch)."""
    prev_month = (as_of.replace(day=1) - dt.timedelta(days=1)).replace(day=1)
    per_item = index.groupBy("area_code", "item_code").agg(F.max("date").alias("newest"))
    per_area = per_item.groupBy("area_code").agg(F.min("newest").alias("newest_common"))
    return per_area.select(
        "area_code",
        "newest_common",
        F.year("newest_common").cast("int").alias("refetch_from_year"),
        (F.trunc(F.to_date("newest_common"), "month") == F.lit(prev_month)).alias("up_to_date"),
    )


def year_over_year(index: DataFrame) -> DataFrame:
    """Each month's change against the same month a year earlier, per series."""
    prior = index.select(
        "area_code",
        "item_code",
        F.add_months(F.to_date("date"), 12).cast("timestamp_ntz").alias("date"),
        F.col("value").alias("prior_value"),
    )
    return index.join(prior, INDEX_KEYS, "inner").select(
        "area_code",
        "item_code",
        "date",
        "value",
        "prior_value",
        F.when(
            F.col("prior_value") != 0,
            100.0 * (F.col("value").cast("double") / F.col("prior_value").cast("double") - 1.0),
        ).alias("yoy_pct"),
    )


def upsert(stored: DataFrame, incoming: DataFrame, keys: list[str]) -> DataFrame:
    """Insert or replace by key: incoming rows win, others are kept."""
    return stored.join(incoming.select(*keys), keys, "left_anti").unionByName(incoming)
