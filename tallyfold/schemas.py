"""Declared schemas of the raw warehouse tables.

Every raw table is read with one of these schemas rather than an inferred
one, so a landed file with a drifted type fails loudly at the scan instead of
silently changing the meaning of a column downstream.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


TS = TimestampNTZType()

LEDGER_TXN = _s(
    ("id", LongType()),
    ("budget_object_id", LongType()),
    ("user_nuid", LongType()),
    ("budget_family_id", LongType()),
    ("is_loan_transfer", BooleanType()),
    ("operation_date", TS),
    ("currency_id", LongType()),
    ("operation_type", StringType()),
    ("account_id", LongType()),
    ("amount", LongType()),
    ("comment", StringType()),
    ("oper_utc_timestamp", TS),
    ("group_id", IntegerType()),
    ("last_modified", TS),
    ("tombstone", TS),
)

# Columns a source fetch returns for a transaction: the payload.
TXN_PAYLOAD_COLUMNS = [f.name for f in LEDGER_TXN.fields][:13]

LEDGER_TXN_FETCH = _s(
    *[(f.name, f.dataType) for f in LEDGER_TXN.fields[:13]],
    ("fetched_at", TS),
)

LEDGER_CHANGE = _s(
    ("revision_id", LongType()),
    ("action_type", StringType()),
    ("change_object_type", StringType()),
    ("object_id", LongType()),
    ("date", TS),
    ("last_modified", TS),
)

BUDGET_CATEGORY = _s(
    ("id", LongType()),
    ("parent_id", LongType()),
    ("budget_family_id", LongType()),
    ("object_type", StringType()),
    ("name", StringType()),
    ("is_hidden", BooleanType()),
    ("sort", IntegerType()),
    ("last_modified", TS),
    ("tombstone", TS),
)

LEDGER_CURRENCY = _s(
    ("id", LongType()),
    ("user_name", StringType()),
    ("currency_code", StringType()),
    ("exchange_rate", DecimalType(10, 2)),
    ("budget_family_id", LongType()),
    ("is_default", BooleanType()),
    ("is_autoupdate", BooleanType()),
    ("is_hidden", BooleanType()),
    ("last_modified", TS),
    ("tombstone", TS),
)

LEDGER_ACCOUNT = _s(
    ("id", LongType()),
    ("budget_family_id", LongType()),
    ("object_type", StringType()),
    ("name", StringType()),
    ("is_hidden", BooleanType()),
    ("is_autohide", BooleanType()),
    ("is_loan", BooleanType()),
    ("sort", IntegerType()),
    ("wallet_user_id", LongType()),
    ("icon_id", StringType()),
    ("last_modified", TS),
    ("tombstone", TS),
)

LEDGER_TAG = _s(
    ("id", LongType()),
    ("parent_id", LongType()),
    ("budget_family_id", LongType()),
    ("name", StringType()),
    ("is_hidden", BooleanType()),
    ("is_shared", BooleanType()),
    ("sort", IntegerType()),
    ("last_modified", TS),
    ("tombstone", TS),
)

# The source's complete set of everything but transactions; columns that a type lacks are NULL.
LEDGER_SNAPSHOT = _s(
    ("object_type", StringType()),
    ("id", LongType()),
    ("budget_family_id", LongType()),
    ("parent_id", LongType()),
    ("name", StringType()),
    ("is_hidden", BooleanType()),
    ("sort", IntegerType()),
    ("is_shared", BooleanType()),
    ("is_autohide", BooleanType()),
    ("is_loan", BooleanType()),
    ("wallet_user_id", LongType()),
    ("icon_id", StringType()),
    ("currency_code", StringType()),
    ("exchange_rate", DecimalType(10, 2)),
    ("is_default", BooleanType()),
    ("is_autoupdate", BooleanType()),
    ("fetched_at", TS),
)

FX_QUOTE = _s(
    ("id", LongType()),
    ("ts", TS),
    ("base_currency_code", StringType()),
    ("currency_code", StringType()),
    ("rate", DecimalType(10, 2)),
)

# Fiat currencies carried by the landed wide rate feed, in feed column order.
FX_WIDE_CURRENCIES = [
    "USD", "GBP", "JPY", "CHF", "PLN", "CZK", "SEK", "NOK", "DKK", "HUF",
    "TRY", "ILS", "CAD", "AUD", "CNY", "HKD", "KRW", "RUB", "HRK",
]

FX_WIDE = _s(
    ("source_file", StringType()),
    ("Date", StringType()),
    *[(c, StringType()) for c in FX_WIDE_CURRENCIES],
)

CANDLE = _s(("time", LongType()), *[(c, StringType()) for c in ("open", "high", "low", "close")])

CRYPTO_PAGE = _s(
    ("coin", StringType()),
    ("status", StringType()),
    ("message", StringType()),
    ("to_ts", LongType()),
    ("candles", ArrayType(CANDLE, True)),
    ("fetched_at", TS),
)

CPI_POINT = _s(
    ("series_id", StringType()),
    ("year", StringType()),
    ("period", StringType()),
    ("value", StringType()),
    ("footnotes", ArrayType(StringType(), True)),
    ("fetched_at", TS),
)

CPI_CODE = _s(
    ("code_kind", StringType()),
    ("code", StringType()),
    ("name", StringType()),
    ("display_level", IntegerType()),
    ("selectable", StringType()),
    ("sort_sequence", IntegerType()),
)

CATEGORY_GROUP_MAP = _s(
    ("name", StringType()),
    ("category_group", StringType()),
)

DIARY_ENTRY = _s(
    ("poll_id", LongType()),
    ("user_id", LongType()),
    ("poll_name", StringType()),
    ("poll_ts", StringType()),
    ("answers", StringType()),
    ("fetched_at", TS),
)

# The stored price index after flattening and upsert.
CPI_INDEX = _s(
    ("date", TS),
    ("area_code", StringType()),
    ("item_code", StringType()),
    ("value", DecimalType(10, 2)),
    ("footnotes", StringType()),
)

CATEGORY_BUDGET = _s(
    ("id", LongType()),
    ("budget_family_id", LongType()),
    ("category_id", LongType()),
    ("month", TS),
    ("amount", LongType()),
    ("set_at", TS),
)

RAW_TABLES: dict[str, StructType] = {
    "ledger_txn": LEDGER_TXN,
    "ledger_txn_fetch": LEDGER_TXN_FETCH,
    "ledger_change": LEDGER_CHANGE,
    "budget_category": BUDGET_CATEGORY,
    "category_budget": CATEGORY_BUDGET,
    "ledger_currency": LEDGER_CURRENCY,
    "ledger_account": LEDGER_ACCOUNT,
    "ledger_tag": LEDGER_TAG,
    "ledger_snapshot": LEDGER_SNAPSHOT,
    "fx_quote": FX_QUOTE,
    "fx_wide": FX_WIDE,
    "crypto_page": CRYPTO_PAGE,
    "cpi_point": CPI_POINT,
    "cpi_code": CPI_CODE,
    "category_group_map": CATEGORY_GROUP_MAP,
    "diary_entry": DIARY_ENTRY,
}
