"""Readers for raw tables, CSV exports and landed API pages, and table sinks."""

from leadflow.sources.bronze import RawTables, conform, read_bronze
from leadflow.sources.csv_exports import read_csv_export
from leadflow.sources.deal_pages import read_deal_pages
from leadflow.sources.sinks import publish_views, recreate_table, write_table

__all__ = [
    "RawTables",
    "conform",
    "publish_views",
    "read_bronze",
    "read_csv_export",
    "read_deal_pages",
    "recreate_table",
    "write_table",
]
