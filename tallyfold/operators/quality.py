"""Declarative data-quality checks.

Each check kind counts its failing rows; NULL passes every kind except
``not_null``. Row-level kinds on one table are evaluated together in a single
aggregate pass (``count_if`` per assertion); keyed kinds (uniqueness,
relationships) are one grouped or anti-join pass each.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tallyfold.functions.money import ntz_lit

ERROR, WARN = "error", "warn"


@dataclass(frozen=True)
class Result:
    """One assertion's outcome as a lazily evaluated one-row DataFrame."""

    model: str
    check_name: str
    failures: DataFrame  # one row, one bigint column "failures"
    severity: str = ERROR


def not_null(c: str) -> tuple[str, Column]:
    return f"not_null({c})", F.col(c).isNull()


def length_is(c: str, n: int = 3) -> tuple[str, Column]:
    return f"length_{n}({c})", F.coalesce(F.length(c) != n, F.lit(False))


def expression_ge_1(c: str) -> tuple[str, Column]:
    return f"expression_ge_1({c})", F.coalesce(~(F.col(c) >= 1), F.lit(False))


def row_checks(model: str, df: DataFrame, checks: list[tuple[str, Column]]) -> list[Result]:
    """Several row-level predicates (True = failing) counted in one pass."""
    # One aggregate shared by all the checks' rows; the repeated exchange is reused.
    agg = df.agg(*[F.count_if(pred).alias(f"c{i}") for i, (_, pred) in enumerate(checks)])
    return [
        Result(model, name, agg.select(F.col(f"c{i}").cast("bigint").alias("failures")))
        for i, (name, _) in enumerate(checks)
    ]


def unique(model: str, df: DataFrame, cols: list[str], name: str | None = None) -> Result:
    """Values (or tuples) of ``cols`` that occur more than once, NULLs ignored."""
    nn = df
    for c in cols:
        nn = nn.where(F.col(c).isNotNull())
    dup = nn.groupBy(*cols).count().where(F.col("count") > 1)
    label = name or (f"unique({cols[0]})" if len(cols) == 1 else f"compound_unique({','.join(cols)})")
    return Result(model, label, dup.agg(F.count("*").cast("bigint").alias("failures")))


def relationship(model: str, df: DataFrame, col: str, parent: DataFrame, field: str, where: Column | None = None, kind: str = "relationship") -> Result:
    """Non-NULL values of ``col`` missing from ``parent.field``."""
    rows = df if where is None else df.where(where)
    rows = rows.where(F.col(col).isNotNull()).select(F.col(col).alias("_v"))
    keys = parent.select(F.col(field).alias("_v")).distinct()
    missing = rows.join(keys, "_v", "left_anti")
    return Result(model, f"{kind}({col})", missing.agg(F.count("*").cast("bigint").alias("failures")))


def same_row_count(model: str, df: DataFrame, other: DataFrame) -> Result:
    """1 when the two row counts differ, else 0."""
    a = df.agg(F.count("*").alias("a"))
    b = other.agg(F.count("*").alias("b"))
    both = a.unionByName(b.withColumnRenamed("b", "a"))
    out = both.agg((F.max("a") != F.min("a")).cast("bigint").alias("failures"))
    return Result(model, "row_count_equal()", out)


def recency(model: str, df: DataFrame, col: str, limit: dt.datetime) -> Result:
    """1 when the newest value is before ``limit`` (or there is none), else 0; a warning."""
    out = df.agg(
        F.when(F.max(col).isNull() | (F.max(col) < ntz_lit(limit)), F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("failures")
    )
    return Result(model, f"recency({col})", out, WARN)


def report(results: list[Result]) -> DataFrame:
    """All assertions as ``(model, check_name, failures, severity, status)``."""
    out = None
    for r in results:
        row = r.failures.select(
            F.lit(r.model).alias("model"),
            F.lit(r.check_name).alias("check_name"),
            F.col("failures"),
            F.lit(r.severity).alias("severity"),
        )
        out = row if out is None else out.unionByName(row)
    return out.withColumn(
        "status",
        F.when(F.col("failures") == 0, F.lit("pass")).when(F.col("severity") == WARN, F.lit("warn")).otherwise(F.lit("fail")),
    )
