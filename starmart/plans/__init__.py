"""Warehouse table builders and reports, as lazy DataFrame plans.

``sql/`` holds, per query, SQL that states the same result over the source
tables as views; the tests run it in DuckDB and compare.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def expected_sql(name: str) -> str:
    """The SQL stating the expected result of query ``name``."""
    return (_SQL_DIR / f"{name}.sql").read_text()


def expected_sql_names() -> list[str]:
    """Names of all queries with expected-result SQL."""
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
