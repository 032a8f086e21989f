"""Named jobs: each reads the tables it needs from a folder, composes operators and returns a DataFrame.

Every job takes ``(spark, tables_dir)`` plus keyword parameters with defaults,
so the same function serves a scheduler, a notebook and the tests.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The DuckDB statement that states what a job returns, kept beside the job as ``<name>.sql``."""
    return (_HERE / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
