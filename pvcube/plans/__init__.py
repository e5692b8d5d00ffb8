"""Whole jobs: each reads the landed tables of a folder and returns a DataFrame.

Every job is a function ``job(spark, folder, **parameters)``.  Beside a job's
module, a ``<job>.sql`` file (when present) states the same result in plain
SQL over the landed tables; the test suite runs both and compares them.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def job_sql(name: str) -> str:
    """The SQL statement of the same result as job ``name``."""
    return (_HERE / f"{name}.sql").read_text()


def jobs_with_sql() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
