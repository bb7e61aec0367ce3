"""Ready-to-run jobs over a folder of stored tables.

Each job takes a SparkSession and the folder holding the tables (one
``<name>.parquet`` each), fixes the job's parameters, and returns the result
DataFrame.  Jobs that write (ingest, retention, registration, snapshots)
write under the session's shared scratch root (see
:func:`tickframe.session.scratch_root`) and return what they wrote, read
back.  A ``<job>.sql`` file beside the jobs states the same result in DuckDB SQL.
"""

from pathlib import Path

SQL_DIR = Path(__file__).parent


def duckdb_sql(name: str) -> str:
    """The DuckDB SQL stored beside the jobs as ``<name>.sql``."""
    return (SQL_DIR / f"{name}.sql").read_text()


def duckdb_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
