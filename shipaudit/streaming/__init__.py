"""Structured Streaming jobs over arriving invoice and manifest files."""

from shipaudit.streaming.charges import (
    read_daily_charges,
    read_package_totals,
    start_daily_charges,
    start_package_totals,
)
from shipaudit.streaming.common import file_stream, run_until_caught_up
from shipaudit.streaming.manifest import read_master, start_manifest_append
from shipaudit.streaming.reconcile import read_published_report, start_reconcile_refresh

__all__ = [
    "file_stream",
    "read_daily_charges",
    "read_master",
    "read_package_totals",
    "read_published_report",
    "run_until_caught_up",
    "start_daily_charges",
    "start_manifest_append",
    "start_package_totals",
    "start_reconcile_refresh",
]
