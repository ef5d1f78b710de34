"""DuckDB reference SQL for the jobs, one ``<job>.sql`` file per job beside the job modules.

Each file states, over the raw Parquet tables registered as views under
their names, what the job of the same name returns. Tests run both and
compare; the SQL is a statement of the semantics, not an execution path.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The reference SQL of the job ``name``."""
    return (SQL_DIR / f"{name}.sql").read_text()


def all_reference_sql() -> dict[str, str]:
    """Job name -> reference SQL, for every job that has one."""
    return {path.stem: path.read_text() for path in sorted(SQL_DIR.glob("*.sql"))}
