"""Scans: incremental file and table reads, batch reads and look-back listings."""

from cinderlake.sources.files import (
    day_folder_glob,
    table_batch_scan,
    table_stream_scan,
    tsv_stream_scan,
)
from cinderlake.sources.tables import load_table

__all__ = ["day_folder_glob", "load_table", "table_batch_scan", "table_stream_scan", "tsv_stream_scan"]
