"""Ready-to-run queries. Each takes ``(spark, data_dir)``, where ``data_dir`` holds the tables of ``plans.data``.

They run the analyses and jobs with fixed parameters. All writes go to scratch tables and directories scoped to
the application, so running a query never modifies the data; use ``uncrate.jobs`` for persistent output.

Where a query can be expressed in SQL, a ``.sql`` file in this package holds a DuckDB version as an independent check.
"""

from importlib import resources


def duckdb_sql(name: str) -> str:
    """Return the DuckDB SQL for the named query. It expects views named after the tables."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
