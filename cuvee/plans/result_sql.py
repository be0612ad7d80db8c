"""SQL statements that state what some queries return, for checking them with DuckDB.

Each statement lives in ``sql/<query>.sql`` beside this module and reads the
tables as views under their own names. Only queries whose result SQL can
state exactly have one; model-based queries are checked by their laws.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def statement(name: str) -> str:
    """The SQL stating the result of query ``name``."""
    return (SQL_DIR / f"{name}.sql").read_text()


def all_statements() -> dict[str, str]:
    """Every result SQL statement, by query name."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
