"""Landed rate feeds: the wide fiat file, crypto candle pages, zipped CSV archives.

Fetching is not part of this library; these readers start from what has
landed (files or a column of payload text) and turn it into stored quotes.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tallyfold.functions.money import epoch_seconds_to_ntz, ntz_lit
from tallyfold.functions.parsing import decimal_text
from tallyfold.schemas import FX_WIDE_CURRENCIES

FIAT_BASE = "EUR"
CRYPTO_BASE = "USD"
MISSING_TEXT = ["N/A", ""]


def rates_unpivot(wide: DataFrame, codes: list[str] = FX_WIDE_CURRENCIES) -> DataFrame:
    """One candidate per feed row and currency column: ``source_file, day, currency_code, text``.

    Missing values (``N/A``, empty or NULL) are dropped.
    """
    long = wide.unpivot(["source_file", "Date"], codes, "currency_code", "text")
    return long.where(F.col("text").isNotNull() & ~F.trim(F.col("text")).isin(MISSING_TEXT)).select(
        "source_file", F.to_date("Date", "yyyy-MM-dd").alias("day"), "currency_code", "text"
    )


def fiat_quotes_after_watermark(
    wide: DataFrame,
    stored: DataFrame,
    wanted: DataFrame,
    first_fact_day: dt.date | None,
    per_currency: bool = True,
) -> DataFrame:
    """New EUR-base quotes for wanted codes after each code's stored watermark.

    ``wanted`` has one column ``currency_code`` (exact codes in use). A code's
    watermark is the date of its newest stored EUR-base quote; a code never
    stored starts at ``first_fact_day`` minus one day. Among candidates for
    one day and code, the later ``source_file`` wins. With ``per_currency``
    off, one watermark (the newest stored EUR-base quote of any code) holds
    for every code, as a single shared high-water mark would. New ids continue after
    the largest stored id, in (day, code) order, so they never collide.
    Columns: ``id, ts, base_currency_code, currency_code, rate``.
    """
    cand = rates_unpivot(wide).join(wanted.distinct(), "currency_code", "left_semi")
    fiat = stored.where(F.col("base_currency_code") == FIAT_BASE)
    if per_currency:
        marks = fiat.groupBy("currency_code").agg(F.to_date(F.max("ts")).alias("mark"))
    else:
        newest = fiat.agg(F.max("ts")).first()[0]
        marks = wanted.distinct().select(
            "currency_code", (F.lit(newest.date()) if newest else F.lit(None).cast("date")).alias("mark")
        )
    start = F.lit(first_fact_day - dt.timedelta(days=1)) if first_fact_day else F.lit(None).cast("date")
    kept = cand.join(marks, "currency_code", "left").where(
        F.when(F.col("mark").isNotNull(), F.col("day") > F.col("mark")).otherwise(F.col("day") >= start)
    )
    best = kept.groupBy("day", "currency_code").agg(F.max_by("text", "source_file").alias("text"))
    max_id = stored.agg(F.max("id")).first()[0] or 0
    codes = [c for c in wide.columns if c not in ("source_file", "Date")]  # the feed's own order, whatever is in use
    code_index = F.array_position(F.array(*[F.lit(c) for c in codes]), F.col("currency_code")) - 1
    epoch = dt.date(1970, 1, 1)
    new_id = (
        F.lit(max_id + 1)
        + F.datediff(F.col("day"), F.lit(epoch)).cast("bigint") * F.lit(len(codes))
        + code_index
    )
    return best.select(
        new_id.cast("bigint").alias("id"),
        F.col("day").cast("timestamp_ntz").alias("ts"),
        F.lit(FIAT_BASE).alias("base_currency_code"),
        "currency_code",
        decimal_text("text").alias("rate"),
    )


# Candle pages as the exchange API returns them: an envelope with a status
# and a list of daily candles with epoch-second times and closing prices.
CANDLE_PAGE_SCHEMA = (
    "struct<Response:string, Message:string, "
    "Data:struct<TimeFrom:bigint, TimeTo:bigint, Data:array<struct<time:bigint, close:double, open:double, "
    "high:double, low:double>>>>"
)


def candles_flatten(pages: DataFrame, after: dt.datetime | None = None) -> tuple[DataFrame, DataFrame]:
    """USD-base quotes from landed candle pages ``(currency_code, page)``; and rejected pages.

    A page is rejected when its status is not ``Success`` or it has no candle
    list. Candles with a zero close are dropped (not the rest of the page),
    candles at or before ``after`` are dropped, and a day repeated across
    adjacent pages appears once.
    Returns ``(quotes, rejects)``; quotes have ``ts, base_currency_code,
    currency_code, rate``.
    """
    parsed = pages.withColumn("_p", F.from_json("page", CANDLE_PAGE_SCHEMA))
    ok = (F.col("_p.Response") == "Success") & F.col("_p.Data.Data").isNotNull()
    rejects = parsed.where(~F.coalesce(ok, F.lit(False))).select(
        "currency_code", "page", F.coalesce(F.col("_p.Message"), F.lit("bad page")).alias("reason")
    )
    candles = parsed.where(ok).select("currency_code", F.explode("_p.Data.Data").alias("c")).where(F.col("c.close") != 0)
    quotes = candles.select(
        epoch_seconds_to_ntz(F.col("c.time")).alias("ts"),
        F.lit(CRYPTO_BASE).alias("base_currency_code"),
        "currency_code",
        F.round(F.col("c.close").cast("decimal(20,6)"), 2).cast("decimal(10,2)").alias("rate"),
    )
    if after is not None:
        quotes = quotes.where(F.col("ts") > ntz_lit(after))
    # Of a day with several closes, the highest is kept, whatever order they arrive in.
    return quotes.groupBy("ts", "base_currency_code", "currency_code").agg(F.max("rate").alias("rate")), rejects


def page_quotes(pages: DataFrame, stored: DataFrame, first_fact_day: dt.date | None) -> tuple[DataFrame, DataFrame]:
    """New USD-base quotes from landed candle pages, and the pages that hold an error with their message.

    A candle counts if it has a time and a close in plain digits above zero. A coin goes on after its newest
    stored USD-base quote; one never stored starts on the day before ``first_fact_day``. Of several candles for
    one coin and time the latest fetch wins, then the page that ends later, then the larger close. Rates are
    rounded half away from zero to two places, so prices below half a cent become 0.00.
    Quotes have ``ts, base_currency_code, currency_code, rate``.
    """
    good = F.coalesce(F.col("status") == "Success", F.lit(False))
    candle = pages.where(good).select("coin", "fetched_at", "to_ts", F.explode("candles").alias("c"))
    priced = F.col("c.close").rlike(r"\A[0-9]+(\.[0-9]+)?\z") & F.col("c.close").rlike("[1-9]")
    candle = candle.where(F.col("c.time").isNotNull() & priced).withColumn("ts", epoch_seconds_to_ntz(F.col("c.time")))
    marks = stored.where(F.col("base_currency_code") == CRYPTO_BASE).groupBy(F.col("currency_code").alias("coin")).agg(F.max("ts").alias("mark"))
    start = ntz_lit(dt.datetime.combine(first_fact_day - dt.timedelta(days=1), dt.time())) if first_fact_day else F.lit(None).cast("timestamp_ntz")
    new = candle.join(marks, "coin", "left").where(F.when(F.col("mark").isNotNull(), F.col("ts") > F.col("mark")).otherwise(F.col("ts") >= start))
    # The third decimal decides how a price is rounded, whatever follows it.
    short = F.regexp_extract("c.close", r"\A[0-9]+(\.[0-9]{1,3})?", 0).cast("decimal(38,3)")
    order = F.struct("fetched_at", "to_ts", F.col("c.close").try_cast("decimal(38,18)"))
    best = new.groupBy("ts", "coin").agg(F.max_by(F.round(short, 2), order).alias("rate"))
    quotes = best.select("ts", F.lit(CRYPTO_BASE).alias("base_currency_code"), F.col("coin").alias("currency_code"), F.col("rate").cast("decimal(10,2)").alias("rate"))
    return quotes, pages.where(~good).select("coin", "to_ts", "fetched_at", "status", "message")


def _zip_rows_schema(columns: list[str]) -> StructType:
    return StructType(
        [StructField("archive", StringType()), StructField("member", StringType())]
        + [StructField(c, StringType()) for c in columns]
    )


def zipped_csv(binary: DataFrame, columns: list[str], member_suffix: str = ".csv") -> DataFrame:
    """Rows of header-keyed CSV members inside ZIP archives.

    ``binary`` is a ``binaryFile`` read (``path``, ``content``). Each archive
    is opened on an executor; every member whose name ends with
    ``member_suffix`` is read with its own header line and mapped to
    ``columns`` by name (a column the member lacks is NULL). All values stay
    text; callers cast them.
    """
    schema = _zip_rows_schema(columns)

    def unzip(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out: list[dict] = []
            for path, content in zip(pdf["path"], pdf["content"]):
                with zipfile.ZipFile(io.BytesIO(content)) as zf:
                    for member in zf.namelist():
                        if not member.endswith(member_suffix):
                            continue
                        with zf.open(member) as fh:
                            reader = csv.DictReader(io.TextIOWrapper(fh, encoding="utf-8", newline=""))
                            for row in reader:
                                rec = {"archive": path, "member": member}
                                for c in columns:
                                    rec[c] = row.get(c)
                                out.append(rec)
                                if len(out) >= 10_000:
                                    yield pd.DataFrame(out, columns=schema.fieldNames())
                                    out = []
            if out:
                yield pd.DataFrame(out, columns=schema.fieldNames())

    return binary.select("path", "content").mapInPandas(unzip, schema)


def read_zipped_csv(spark, path: str, columns: list[str], member_suffix: str = ".csv") -> DataFrame:
    """``zipped_csv`` over the ``*.zip`` archives landed under ``path``."""
    binary = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(path)
    return zipped_csv(binary, columns, member_suffix)


def typed_rate_rows(rows: DataFrame, codes: list[str] = FX_WIDE_CURRENCIES) -> DataFrame:
    """Rate CSV rows typed: ``Date`` as a date, each currency as ``decimal(18,4)`` (NULL when missing)."""
    return rows.select(
        "archive",
        "member",
        F.to_date("Date", "yyyy-MM-dd").alias("Date"),
        *[F.trim(F.col(c)).try_cast("decimal(18,4)").alias(c) for c in codes],
    )


# Price-index API responses: a status and, per series, its monthly data points.
INDEX_RESPONSE_SCHEMA = (
    "struct<status:string, message:array<string>, Results:struct<series:array<struct<seriesID:string, "
    "data:array<struct<year:string, period:string, periodName:string, value:string, "
    "footnotes:array<struct<code:string, text:string>>>>>>>>"
)


def index_flatten(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Landed price-index responses (``response`` text, ``fetched_at``) as points.

    Only responses with status ``REQUEST_SUCCEEDED`` are read; every series'
    data points become rows in the landed point layout (``series_id, year,
    period, value, footnotes, fetched_at``) with footnotes as the list of their
    texts. Failed responses are returned as the second frame.
    """
    parsed = responses.withColumn("_r", F.from_json("response", INDEX_RESPONSE_SCHEMA))
    ok = F.coalesce(F.col("_r.status") == "REQUEST_SUCCEEDED", F.lit(False))
    failed = parsed.where(~ok).select("response", "fetched_at", F.col("_r.status").alias("status"))
    series = parsed.where(ok).select("fetched_at", F.explode("_r.Results.series").alias("s"))
    points = series.select("fetched_at", F.col("s.seriesID").alias("series_id"), F.explode("s.data").alias("p"))
    return (
        points.select(
            "series_id",
            F.col("p.year").alias("year"),
            F.col("p.period").alias("period"),
            F.col("p.value").alias("value"),
            F.transform(F.coalesce(F.col("p.footnotes"), F.array()), lambda f: f["text"]).alias("footnotes"),
            "fetched_at",
        ),
        failed,
    )
