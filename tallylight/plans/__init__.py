"""Runnable jobs: each reads an export directory or a store, runs operators, and returns its result.

Every job is a function of `(spark, data_dir)`. Jobs that write also take `out_dir`, the directory of a
`TableStore`; without it, tables are written to scratch space and kept until the application exits. The
`sql` directory holds equivalent DuckDB queries for the non-approximate jobs, which the tests compare against.
"""

from __future__ import annotations

from datetime import datetime
from importlib import resources

# Default timestamp of the exports, which can be overridden per job.
EXPORTED_AT = datetime(2024, 6, 1)


def get_equivalent_sql(job_name: str) -> str:
    """Return a DuckDB query over the exports that produces the same rows as the named job."""
    return (resources.files(__name__) / "sql" / f"{job_name}.sql").read_text(
        encoding="utf-8"
    )
