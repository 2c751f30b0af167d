"""Readers that turn source tables and raw delivery lines into typed DataFrames."""

from shelfstat.sources.readers import (
    FEATURE_COLUMNS,
    SALES_COLUMNS,
    STORE_COLUMNS,
    load_store_features,
    load_store_master,
    read_features,
    read_sales,
    read_sales_lines,
    read_stores,
    scan_csv,
    scan_text,
    typed_sales,
)
from shelfstat.sources.sales_lines import (
    SALES_HEADER,
    drop_header_lines,
    ingest_sales_lines,
    ingest_text_deliveries,
    parse_sales_lines,
    quarantine_sales_lines,
)

__all__ = [
    "FEATURE_COLUMNS",
    "SALES_COLUMNS",
    "SALES_HEADER",
    "STORE_COLUMNS",
    "drop_header_lines",
    "ingest_sales_lines",
    "ingest_text_deliveries",
    "load_store_features",
    "load_store_master",
    "parse_sales_lines",
    "quarantine_sales_lines",
    "read_features",
    "read_sales",
    "read_sales_lines",
    "read_stores",
    "scan_csv",
    "scan_text",
    "typed_sales",
]
