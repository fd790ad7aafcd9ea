"""Table schemas, readers and writers."""

from shelfwise.sources.tables import SCHEMAS, read_table, table_path
from shelfwise.sources.sinks import (
    is_saved, latest_version, read_report, report_saved, save_report, write_table, write_version)

__all__ = ["SCHEMAS", "read_table", "table_path", "is_saved", "latest_version", "read_report",
           "report_saved", "save_report", "write_table", "write_version"]
