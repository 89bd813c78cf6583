"""Sources and sinks: declared-schema scans, strict CSV export loading, table writes."""

from .csv_export import parse_export_lines, read_export_files
from .sinks import (
    Counted,
    committed_versions,
    new_build,
    publish_build,
    publish_view,
    read_build,
    read_table,
    replace_table,
    stored_files,
    work_dir,
    write_in_build,
)
from .tables import crash_reports, scan_table, table_path

__all__ = [
    "Counted",
    "committed_versions",
    "crash_reports",
    "new_build",
    "parse_export_lines",
    "publish_build",
    "publish_view",
    "read_build",
    "read_export_files",
    "read_table",
    "replace_table",
    "scan_table",
    "stored_files",
    "table_path",
    "work_dir",
    "write_in_build",
]
