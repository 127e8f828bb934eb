"""The audit jobs.

Each job has a ``DataFrame``-level function (inputs are DataFrames, so a
caller can feed CSV, workbook or table sources) and a table-level function
named after the report, taking ``(spark, root)`` where ``root`` is a folder
of parquet feeds.  Where a report can be stated in plain SQL, a ``.sql``
file of the same name beside the module states it for DuckDB over the same
feeds; the tests compare the Spark job with it.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def reference_sql(name: str) -> str:
    """The SQL statement of report ``name`` (a ``.sql`` file beside the jobs)."""
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def reference_sql_names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))
