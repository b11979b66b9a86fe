"""Readers for trip tables, landed CSV files, catalog tables and message topics."""

from farebox.sources.csv import (
    MONTH_FILE,
    check_csv_path,
    month_paths,
    scan_csv_declared,
    scan_csv_inferred,
    scan_csv_pinned,
    scan_csv_text,
    with_file_month,
)
from farebox.sources.tables import read_parquet, read_table, table_path

__all__ = [
    "MONTH_FILE",
    "check_csv_path",
    "month_paths",
    "read_parquet",
    "read_table",
    "scan_csv_declared",
    "scan_csv_inferred",
    "scan_csv_pinned",
    "scan_csv_text",
    "table_path",
    "with_file_month",
]
