"""Reference SQL (DuckDB dialect) stating what several queries return.

Each ``NAME.sql`` file computes one query's result from the raw tables,
registered as views under their own names. ``{other}`` placeholders pull in
another file's SQL as a subquery, so the statements compose like the jobs.
The test suite runs them with DuckDB and compares with the Spark jobs.
"""

from __future__ import annotations

import re
from pathlib import Path

_DIR = Path(__file__).parent
_PLACEHOLDER = re.compile(r"\{([a-z][a-z_0-9]*)\}")


def names() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql"))


def reference_sql(name: str) -> str:
    """The expanded SQL of one reference statement."""
    text = (_DIR / f"{name}.sql").read_text()
    return _PLACEHOLDER.sub(lambda m: reference_sql(m.group(1)), text)
