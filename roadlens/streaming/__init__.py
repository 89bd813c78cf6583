"""Structured Streaming jobs: export-file loading and live daily counts."""

from .daily_counts import current_daily_counts, daily_counts, start_daily_stream
from .export_loader import file_verdicts, loaded_records, start_export_stream

__all__ = [
    "current_daily_counts",
    "daily_counts",
    "file_verdicts",
    "loaded_records",
    "start_daily_stream",
    "start_export_stream",
]
