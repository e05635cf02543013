"""Reference SQL statements kept beside the jobs.

Each ``<name>.sql`` file in this folder states, in plain SQL over the raw
tables (registered as views under their own names), what the job ``<name>``
returns.  The test suite runs them in DuckDB and compares the rows with the
Spark job.
"""

from __future__ import annotations

from pathlib import Path

_FOLDER = Path(__file__).resolve().parent


def reference_sql_names() -> list[str]:
    """Names of all jobs with a reference statement."""
    return sorted(p.stem for p in _FOLDER.glob("*.sql"))


def reference_sql(name: str) -> str:
    """The reference statement of job ``name``."""
    return (_FOLDER / f"{name}.sql").read_text()
