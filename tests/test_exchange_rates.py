"""New quotes from both landed rate feeds, and the ids they get over several loads."""

from __future__ import annotations

import shutil

import duckdb
import pyarrow.parquet as pq
import pytest

from tallyfold.io import read_committed, state_root, table
from tallyfold.operators.mutations import numbered
from tallyfold.plans import feeds
from tallyfold.plans.sql import reference_sql


def found(df) -> list[tuple]:
    return sorted(tuple(map(str, r)) for r in df.select("ts", "base_currency_code", "currency_code", "rate").collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_new_quotes_over_three_loads(spark, data_root, tmp_path, folder):
    landed = str(shutil.copytree(data_root / folder, tmp_path / folder))
    (tmp_path / folder).chmod(0o755)  # the copy of a read-only folder is read-only too
    con = duckdb.connect()
    for name in ("fx_wide", "fx_quote", "crypto_page", "ledger_txn", "ledger_currency"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{landed}/{name}.parquet')")
    wanted = sorted(tuple(map(str, r)) for r in con.execute(reference_sql("new_quotes")).fetchall())
    path = tmp_path / folder / "crypto_page.parquet"
    pages = pq.read_table(path)

    def land(rows) -> None:
        new = path.with_suffix(".new")
        pq.write_table(rows, new)
        new.replace(path)

    land(pages.filter([c == "BTC" for c in pages["coin"].to_pylist()]))  # the other coins' pages land later
    first = {r.id: r for r in feeds.exchange_rates_load(spark, landed).collect()}
    land(pages)
    second = feeds.exchange_rates_load(spark, landed)
    assert found(second) == wanted and len(first) < len(wanted)
    rows = {r.id: r for r in second.collect()}
    assert len(rows) == len(wanted) and first.items() <= rows.items()
    assert not rows.keys() & {r.id for r in table(spark, landed, "fx_quote").select("id").collect()}

    assert {r.id: r for r in feeds.exchange_rates_load(spark, landed).collect()} == rows
    assert feeds.appended_quotes(spark, landed).count() == len(rows)
    errors = read_committed(spark, state_root(spark, "exchange_rates", landed), "candle_page_errors")
    assert errors.count() == len({(r["coin"], r["to_ts"], r["fetched_at"]) for r in pages.to_pylist() if r["status"] != "Success"}) > 0


def test_numbers_have_no_gaps_and_follow_the_order(spark):
    rows = numbered(spark.range(1000).selectExpr("(id * 7919) % 1000 as n").repartition(7), 50, ["n"]).collect()
    assert {(r.n, r.id) for r in rows} == {(n, n + 51) for n in range(1000)}
    assert numbered(spark.range(0), 5, ["id"], "number").count() == 0
