"""Diary jobs: the whole load with routing and partial upsert, typed views, summaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, MapType, StringType, StructField, StructType, TimestampNTZType

from tallyfold.io import append_missing, read_current, state_root, table, work_path, write_next
from tallyfold.operators import diary as d
from tallyfold.operators import streaks as s

STORED_ENTRY = StructType(
    [
        StructField("poll_name", StringType()),
        StructField("poll_id", LongType()),
        StructField("user_id", LongType()),
        StructField("poll_ts", TimestampNTZType()),
        StructField("answers", MapType(StringType(), StringType())),
        StructField("fetched_at", TimestampNTZType()),
        StructField("answered_at", MapType(StringType(), TimestampNTZType())),
        StructField("fetches", ArrayType(TimestampNTZType())),
    ]
)
ENTRY_COLUMNS = ["poll_name", "poll_id", "user_id", "poll_ts", "answers"]


def load_batch(
    spark: SparkSession, landed: DataFrame, root: str, rejects_dir: str, use_watermark: bool = True
) -> DataFrame:
    """Upsert one batch of landed answers into the stored diary under ``root``.

    Each user is loaded from its own newest stored poll time, together with
    whatever arrived late; entries with undeclared answer keys (or of unknown
    polls) also go to ``rejects_dir``, each once; the merged state is written
    as the next version. ``use_watermark=False``
    merges every landed row (a stream sees each row once anyway).
    """
    stored = read_current(spark, root, STORED_ENTRY)
    if stored is None or not use_watermark:
        batch = landed
    else:
        # From each user's newest answer on, and earlier answers or fetches that no load has seen.
        newest = d.since_watermark(landed, d.watermarks(stored)).select(*landed.columns)
        batch = newest.unionByName(d.not_merged(landed, stored)).distinct()
    checked = d.with_declared(d.parse_answers(batch))
    bad = checked.where(F.col("declared").isNull() | (F.size("unknown_keys") > 0))
    rejected = bad.select("poll_name", "poll_id", "user_id", "poll_ts", "answers", "fetched_at", "unknown_keys")
    append_missing(rejected, rejects_dir, [*d.ENTRY_KEYS, "fetched_at"])
    incoming = d.merge_fetches(batch)
    merged = incoming if stored is None else d.merge_into(stored, incoming)
    # One folder per poll (``poll_name=...``), every answer kept as text.
    return write_next(merged.select(*STORED_ENTRY.fieldNames()), root, partition_by=["poll_name"])


def diary_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole diary load: parse, route, partial upsert by entry key."""
    root = state_root(spark, "diary", data_dir)
    rejects_dir = work_path(spark, "quarantine", "diary_entry", root.rsplit("/", 1)[-1])
    return load_batch(spark, table(spark, data_dir, "diary_entry"), root, rejects_dir).select(*ENTRY_COLUMNS)


def entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged diary entries computed straight from the landed answers."""
    return d.merge_fetches(table(spark, data_dir, "diary_entry"))


def diary_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per poll and user, the newest stored answer time and the entry count."""
    return d.watermarks(entries(spark, data_dir))


def diary_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed answer's target table; rows are also written per target."""
    routed = d.route(table(spark, data_dir, "diary_entry"))
    landed = table(spark, data_dir, "diary_entry").withColumn(
        "target", F.when(F.col("poll_name").isin(list(d.POLL_FIELDS)), F.col("poll_name")).otherwise(F.lit("_rejected"))
    )
    write_next(landed, state_root(spark, "routed_diary_entry", data_dir), partition_by=["target"])
    return routed


def diary_widen(spark: SparkSession, data_dir: str) -> DataFrame:
    """One text column per declared answer key, plus the undeclared keys."""
    return d.widen(table(spark, data_dir, "diary_entry"))


def stage_headache_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed basic headache entries."""
    return d.stage_headache(entries(spark, data_dir))


def stage_headache_log_ext(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed extended headache entries."""
    return d.stage_headache(entries(spark, data_dir), extended=True)


def stage_morning_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed morning sleep entries."""
    return d.stage_morning(entries(spark, data_dir))


def stage_pill_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed pill intake entries."""
    return d.stage_pill(entries(spark, data_dir))


def diary_parse_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers that cannot be read as their declared type."""
    return d.parse_rejects(entries(spark, data_dir))


def headache_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basic and extended headache entries together (common columns)."""
    e = entries(spark, data_dir)
    basic = d.stage_headache(e)
    ext = d.stage_headache(e, extended=True).select(*basic.columns)
    return basic.unionByName(ext)


def daily_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and day: events, current run of event days, days since the last."""
    return s.daily_streaks(headache_events(spark, data_dir), "user_id", "start_time", dt.date(2022, 12, 14))


def headache_calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest headache run and longest headache-free stretch per user."""
    return s.calendar_gaps(daily_streaks(spark, data_dir))


def headache_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly headache days per user against the same month a year earlier."""
    return s.monthly_year_over_year(headache_events(spark, data_dir), "user_id", "start_time", dt.date(2022, 12, 31))


def headache_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaks per user with the original calendar and join behaviour."""
    return s.event_streaks_as_logged(headache_events(spark, data_dir), "user_id", "start_time", dt.date(2022, 12, 14))


def headache_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and month: events, event days, medicated and helped events."""
    ev = headache_events(spark, data_dir).where(F.col("start_time").isNotNull())
    return (
        ev.groupBy("user_id", F.trunc(F.to_date("start_time"), "month").alias("month"))
        .agg(
            F.count("*").alias("events"),
            F.count_distinct(F.to_date("start_time")).alias("event_days"),
            F.count(F.when(F.col("drug_used"), 1)).alias("medicated"),
            F.count(F.when(F.col("drug_helped"), 1)).alias("helped"),
        )
        .withColumn("helped_share", F.when(F.col("medicated") > 0, F.col("helped") / F.col("medicated")))
    )


def medication_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per drug as written: uses, helped uses, share and distinct users."""
    ev = headache_events(spark, data_dir)
    used = F.col("drug_used")
    return (
        ev.groupBy("drug_type")
        .agg(
            F.count(F.when(used, 1)).alias("uses"),
            F.count(F.when(used & F.col("drug_helped"), 1)).alias("helped"),
            F.count_distinct(F.when(used, F.col("user_id"))).alias("users"),
        )
        .select(
            "drug_type",
            "uses",
            "helped",
            F.when(F.col("uses") > 0, F.col("helped") / F.col("uses")).alias("helped_share"),
            "users",
        )
    )


def sleep_weekly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly sleep and fatigue averages per user (weeks start on Monday)."""
    m = d.stage_morning(entries(spark, data_dir))
    return m.groupBy("user_id", F.next_day(F.date_sub(F.to_date("poll_ts"), 7), "Mon").alias("week")).agg(
        F.count("*").alias("nights"),
        F.avg(F.col("fatigue").cast("double")).alias("avg_fatigue"),
        F.avg(F.col("slept_enough").cast("double")).alias("avg_slept_enough"),
        F.count(F.when(F.col("midnight_woke_up"), 1)).alias("woke_up_nights"),
    )


def pill_intake_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily pill intakes and total dose per user and drug."""
    p = d.stage_pill(entries(spark, data_dir))
    return p.groupBy("user_id", F.to_date("poll_ts").alias("day"), "drug_type").agg(
        F.count("*").alias("intakes"), F.sum(F.col("drug_dose").cast("bigint")).alias("total_dose")
    )


def medication_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive days on which a user took the same drug for a headache.

    Medicated headache days (``drug_used`` true, readable start time) are
    reduced to distinct (user, drug, day); consecutive days share
    ``day - row_number``, so each run is one group. The window sees one row
    per user, drug and day. Columns: ``user_id, drug_type, run_start,
    run_end, days``.
    """
    ev = headache_events(spark, data_dir).where(F.col("drug_used") & F.col("start_time").isNotNull())
    days = ev.select("user_id", "drug_type", F.to_date("start_time").alias("day")).distinct()
    w = Window.partitionBy("user_id", "drug_type").orderBy("day")
    island = F.date_sub(F.col("day"), F.row_number().over(w).cast("int"))
    return (
        days.withColumn("_island", island)
        .groupBy("user_id", "drug_type", "_island")
        .agg(F.min("day").alias("run_start"), F.max("day").alias("run_end"), F.count("*").alias("days"))
        .drop("_island")
    )


def medication_overuse(spark: SparkSession, data_dir: str, window_days: int = 30, limit: int = 10) -> DataFrame:
    """Each day on which a user took a headache drug, with such days among the last 30 and a warning from 10 on.

    Drugs taken that often may cause headaches themselves. The window sees one row per user and day.
    """
    taken = headache_events(spark, data_dir).where(F.col("drug_used") & F.col("start_time").isNotNull())
    days = taken.select("user_id", F.to_date("start_time").alias("day")).distinct()
    recent = Window.partitionBy("user_id").orderBy(F.unix_date("day")).rangeBetween(1 - window_days, 0)
    counted = days.withColumn("days_30", F.count(F.lit(1)).over(recent).cast("int"))
    return counted.withColumn("overuse", F.col("days_30") >= limit)


def headache_rate_by_sleep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of headache days per user and reported sleep quality, over the days with a morning entry.

    Of several mornings on one day the one answered last counts.
    """
    mornings = stage_morning_log(spark, data_dir).where(F.col("sleep_end_time").isNotNull())
    last = F.max(F.struct("poll_ts", "poll_id", "slept_enough", "fatigue")).alias("m")
    mornings = mornings.groupBy("user_id", F.to_date("sleep_end_time").alias("day")).agg(last)
    ached = headache_events(spark, data_dir).where(F.col("start_time").isNotNull())
    ached = ached.select("user_id", F.to_date("start_time").alias("day"), F.lit(1).alias("ached")).distinct()
    return (
        mornings.join(ached, ["user_id", "day"], "left")
        .groupBy("user_id", F.col("m.slept_enough").alias("slept_enough"))
        .agg(F.count(F.lit(1)).alias("mornings"), F.count("ached").alias("headache_days"), F.avg("m.fatigue").alias("avg_fatigue"))
        .select("user_id", "slept_enough", "mornings", "headache_days", (F.col("headache_days") / F.col("mornings")).alias("headache_share"), "avg_fatigue")
    )
