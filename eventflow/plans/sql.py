"""Plain-SQL statements of what the jobs compute, kept beside them as ``<job>.sql``.

They are written for DuckDB over the raw tables (each registered as a view
under its table name) and serve as an independent statement of each result:
tests run both and compare.  Timestamps come out as UTC without a zone.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def statement(name: str) -> str:
    """The SQL text of job ``name``."""
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of all jobs that have a SQL statement."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
