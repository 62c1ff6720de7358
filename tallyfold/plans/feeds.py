"""Feed loading jobs: new quotes from the landed wide fiat file and the crypto candle pages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.io import commit, committed_tables, read_committed, state_root, table, version_paths, write_next
from tallyfold.operators.mutations import append_new, numbered
from tallyfold.schemas import FX_QUOTE
from tallyfold.sources.feeds import FIAT_BASE, fiat_quotes_after_watermark, page_quotes

QUOTE_KEYS = ["ts", "base_currency_code", "currency_code"]


def fx_feed_quotes(spark: SparkSession, data_dir: str, currencies: DataFrame | None = None, txn: DataFrame | None = None) -> DataFrame:
    """The quotes the landed wide feed adds to the stored quote table.

    Currencies in use and the first transaction come from the landed ledger unless given.
    """
    currencies = table(spark, data_dir, "ledger_currency") if currencies is None else currencies
    wanted = (
        currencies.where(F.col("tombstone").isNull() & F.col("currency_code").isNotNull())
        .where(F.col("currency_code") != FIAT_BASE)
        .select("currency_code")
        .distinct()
    )
    return fiat_quotes_after_watermark(
        table(spark, data_dir, "fx_wide"), table(spark, data_dir, "fx_quote"), wanted, first_fact_day(spark, data_dir, txn)
    )


def first_fact_day(spark: SparkSession, data_dir: str, txn: DataFrame | None = None) -> dt.date | None:
    """Day of the earliest live transaction."""
    txn = table(spark, data_dir, "ledger_txn") if txn is None else txn
    first = txn.where(F.col("tombstone").isNull()).agg(F.min("operation_date")).first()[0]
    return first.date() if first else None


def fx_feed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """New EUR-base quotes for currencies in use; appended to the stored quotes once.

    Returns the quotes this feed adds to the landed quote table. Only keys
    not already appended by an earlier run are written (as a new version of
    the appended-quotes folder), so replaying the same feed appends nothing.
    """
    new = fx_feed_quotes(spark, data_dir)
    root = state_root(spark, "fx_quote_appended", data_dir)
    done = version_paths(spark, root)
    if done:
        already = spark.read.schema(FX_QUOTE).parquet(*done.values())
        todo = new.join(already.select(*QUOTE_KEYS), QUOTE_KEYS, "left_anti")
    else:
        todo = new
    if not todo.isEmpty():
        write_next(todo.select(*FX_QUOTE.fieldNames()), root)
    return new


def crypto_candles_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The USD-base quotes that the landed candle pages add to the stored quote table."""
    quotes, _ = page_quotes(table(spark, data_dir, "crypto_page"), table(spark, data_dir, "fx_quote"), first_fact_day(spark, data_dir))
    return quotes


def exchange_rates_load(
    spark: SparkSession, data_dir: str, currencies: DataFrame | None = None, txn: DataFrame | None = None
) -> DataFrame:
    """Bring the stored quotes up to date from both landed feeds; returns the quotes they add to the landed table.

    Quotes that an earlier load appended keep their ids, and new ones get ids after all that were ever given
    out, so replaying the same feeds appends nothing. Pages with an error are listed in ``candle_page_errors``.
    Quotes, errors and the highest id become current together.
    """
    root, landed = state_root(spark, "exchange_rates", data_dir), table(spark, data_dir, "fx_quote")
    fiat = fx_feed_quotes(spark, data_dir, currencies, txn).drop("id")
    crypto, errors = page_quotes(table(spark, data_dir, "crypto_page"), landed, first_fact_day(spark, data_dir, txn))
    new = fiat.unionByName(crypto)
    highest, _ = committed_tables(spark, root)  # commits are numbered by the highest id given out
    appended = appended_quotes(spark, data_dir)
    highest = max(highest, landed.agg(F.max("id")).first()[0] or 0)
    fresh = numbered(append_new(appended, new, QUOTE_KEYS), highest, QUOTE_KEYS).select(*FX_QUOTE.fieldNames())
    last = fresh.agg(F.max("id")).first()[0]
    known = read_committed(spark, root, "candle_page_errors")
    errors = errors.distinct() if known is None else errors.subtract(known)
    if last is not None or not errors.isEmpty():
        commit(spark, root, last or highest, {}, {"candle_page_errors": errors, "fx_quote": fresh})
    return appended_quotes(spark, data_dir).join(new.select(*QUOTE_KEYS), QUOTE_KEYS, "left_semi").select(*FX_QUOTE.fieldNames())


def appended_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """All quotes that loads have added to the landed quote table."""
    found = read_committed(spark, state_root(spark, "exchange_rates", data_dir), "fx_quote")
    return spark.createDataFrame([], FX_QUOTE) if found is None else found
