"""Jobs that read a folder of tables and compose the operators into results.

Beside the jobs, ``sql/`` holds plain SQL statements of what several jobs
compute, written against the same tables as views.  They serve as an
independent statement of each result for tests.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """The SQL text that states the result of the job ``name``."""
    return (SQL_DIR / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
