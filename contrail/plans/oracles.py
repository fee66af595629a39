"""Reference SQL for the queries whose result plain SQL can state, one file
per query under ``sql/``, named after the query. It is written for DuckDB
over the same Parquet tables registered as views under their table names,
and the test suite compares each query's result with it."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def oracle_queries() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
