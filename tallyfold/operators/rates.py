"""Exchange rates: per-dollar cross rates, daily forward fill, gap and level stats.

A stored quote ``(ts, base, code, rate)`` means ``rate`` units of ``code``
per one unit of ``base``. Everything here restates quotes as units of a
currency per one US dollar, then forward-fills them to calendar days.

The daily fill avoids a range (theta) join: each rate's validity interval is
expanded into its days with ``explode(sequence(...))`` so that consumers join
on the equality ``(currency_code, day)``. The expanded table is bounded by
currencies x calendar days, independent of the ledger's size.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TARGET = "USD"
DEFAULT_AS_OF = dt.date(2022, 12, 31)


def _ratio(num: Column, den: Column, scale: int = 2, precision: int = 10) -> Column:
    """``num / den`` rounded half away from zero; NULL for a zero or NULL divisor."""
    # In hundredths and whole numbers, because a decimal quotient would be rounded once more on its way.
    n, d = ((x * 100).cast("decimal(14,0)") for x in (num, den))
    units = F.call_function("div", n * F.lit(2 * 10**scale).cast("decimal(12,0)") + d, d * 2)
    return F.when(den != 0, units.cast("decimal(20,0)") / F.lit(10**scale).cast("decimal(12,0)")).cast(f"decimal({precision},{scale})")


def cross_rates(quotes: DataFrame, target: str = TARGET, scale: int = 2) -> DataFrame:
    """Every quote restated as units of ``currency_code`` per one ``target``.

    Cross: neither side is the target; divide by the target quote of the same
    ``ts`` and base (no such quote, no row). Inverse: the code is the target;
    the base becomes the currency at ``1 / rate``. Direct: the base is the
    target; unchanged. Repeated quotes are all kept.
    Columns: ``quote_id, usd_quote_id, ts, currency_code, rate``.
    """
    q = quotes.select("id", "ts", "base_currency_code", "currency_code", "rate")
    tgt = F.lit(target)
    usd = q.where((F.col("currency_code") == tgt) & (F.col("base_currency_code") != tgt)).select(
        F.col("id").alias("usd_quote_id"),
        F.col("ts"),
        F.col("base_currency_code"),
        F.col("rate").alias("usd_rate"),
    )
    cross = (
        q.where((F.col("base_currency_code") != tgt) & (F.col("currency_code") != tgt))
        .join(usd, ["ts", "base_currency_code"], "inner")
        .select(
            F.col("id").alias("quote_id"),
            "usd_quote_id",
            "ts",
            "currency_code",
            _ratio(F.col("rate"), F.col("usd_rate"), scale).alias("rate"),
        )
    )
    inverse = q.where((F.col("base_currency_code") != tgt) & (F.col("currency_code") == tgt)).select(
        F.col("id").alias("quote_id"),
        F.lit(None).cast("bigint").alias("usd_quote_id"),
        "ts",
        F.col("base_currency_code").alias("currency_code"),
        _ratio(F.lit(1).cast("decimal(10,0)"), F.col("rate"), scale).alias("rate"),
    )
    direct = q.where(F.col("base_currency_code") == tgt).select(
        F.col("id").alias("quote_id"),
        F.lit(None).cast("bigint").alias("usd_quote_id"),
        "ts",
        "currency_code",
        F.col("rate").cast(f"decimal(10,{scale})").alias("rate"),
    )
    return cross.unionByName(inverse).unionByName(direct)


def inverted_quotes(quotes: DataFrame, target: str = TARGET, scale: int = 10) -> DataFrame:
    """Quotes with base ``target`` read as target units per coin, restated per target.

    ``rate = 1 / stored rate`` at ``scale`` places (NULL for a zero rate).
    Columns: ``quote_id, ts, currency_code, rate``.
    """
    return quotes.where(F.col("base_currency_code") == F.lit(target)).select(
        F.col("id").alias("quote_id"),
        "ts",
        "currency_code",
        _ratio(F.lit(1).cast("decimal(10,0)"), F.col("rate"), scale, 20).alias("rate"),
    )


def _ceil_day(ts: Column) -> Column:
    """The first calendar day whose midnight is at or after ``ts``."""
    d = F.to_date(ts)
    return F.when(ts == d.cast("timestamp_ntz"), d).otherwise(F.date_add(d, 1))


def daily_rates(
    rates: DataFrame,
    as_of: dt.date = DEFAULT_AS_OF,
    extend_to: dt.date | None = None,
) -> DataFrame:
    """Forward-fill each currency's rate to every calendar day.

    A rate holds from its ``ts`` until the currency's next ``ts`` (the last
    one until ``as_of`` + 1 day); a day takes the rate in force at its
    midnight. Among equal ``ts`` only the last by ``quote_id, usd_quote_id``
    holds. Days span the first midnight at or after the earliest quote to
    the last midnight at or before the latest quote, over all currencies, or
    through ``extend_to`` when given (the last rate then holds to it).
    Columns: ``date_day, currency_code, rate``.
    """
    end_of_time = as_of if extend_to is None else extend_to
    stop = F.lit(end_of_time + dt.timedelta(days=1)).cast("timestamp_ntz")
    w = Window.partitionBy("currency_code").orderBy("ts", "quote_id", "usd_quote_id")
    # Global extent of the quotes: two scalars, read once.
    lo, hi = rates.agg(F.min("ts"), F.max("ts")).first()
    if lo is None:
        return rates.sparkSession.createDataFrame([], "date_day date, currency_code string, rate decimal(10,2)")
    first_day = (lo + dt.timedelta(days=1)).date() if lo.time() != dt.time(0) else lo.date()
    last_day = hi.date() if extend_to is None else extend_to
    intervals = rates.select(
        "currency_code",
        "rate",
        F.col("ts").alias("valid_from"),
        F.coalesce(F.lead("ts").over(w), stop).alias("valid_to"),
    )
    # Days d with valid_from <= midnight(d) < valid_to, clipped to the span.
    spans = intervals.select(
        "currency_code",
        "rate",
        F.greatest(_ceil_day(F.col("valid_from")), F.lit(first_day)).alias("d0"),
        F.least(F.date_sub(_ceil_day(F.col("valid_to")), 1), F.lit(last_day)).alias("d1"),
    ).where(F.col("d0") <= F.col("d1"))
    return spans.select(
        F.explode(F.sequence("d0", "d1")).alias("date_day"), "currency_code", "rate"
    )


def quote_gaps(rates: DataFrame, min_gap_days: int = 3) -> DataFrame:
    """Stretches of more than ``min_gap_days`` days between a currency's quote dates."""
    days = rates.select("currency_code", F.to_date("ts").alias("d")).distinct()
    w = Window.partitionBy("currency_code").orderBy("d")
    nxt = days.withColumn("nd", F.lead("d").over(w))
    return nxt.where(F.datediff("nd", "d") > min_gap_days).select(
        "currency_code",
        F.col("d").alias("gap_start"),
        F.col("nd").alias("gap_end"),
        F.datediff("nd", "d").cast("int").alias("gap_days"),
    )


def monthly_rate_stats(daily: DataFrame) -> DataFrame:
    """Monthly count, extremes, mean and sample deviation of daily rates."""
    r = F.col("rate").cast("double")
    return daily.groupBy("currency_code", F.trunc("date_day", "month").alias("month")).agg(
        F.count("*").alias("days"),
        F.min("rate").alias("min_rate"),
        F.max("rate").alias("max_rate"),
        F.avg(r).alias("avg_rate"),
        F.when(F.count("*") > 1, F.stddev_samp(r)).alias("std_rate"),
    )
