"""Feed readers and report writers."""

from shipaudit.sources.csv import LATIN1, UTF8, MissingColumnsError, cast_columns, read_csv_text, require_columns
from shipaudit.sources.ordering import with_source_order
from shipaudit.sources.sinks import read_report, read_runs, run_counts, write_report, write_run
from shipaudit.sources.tables import FEEDS, read_table, table_path
from shipaudit.sources.workbook import workbook_cells

__all__ = [
    "FEEDS",
    "LATIN1",
    "UTF8",
    "MissingColumnsError",
    "cast_columns",
    "read_csv_text",
    "read_report",
    "read_runs",
    "read_table",
    "require_columns",
    "run_counts",
    "table_path",
    "with_source_order",
    "workbook_cells",
    "write_report",
    "write_run",
]
