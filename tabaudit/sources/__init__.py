"""Inputs and outputs: parquet tables, CSV files and lines, pandas frames."""

from tabaudit.sources.csv import drop_index_column, read_csv, read_csv_pandas_api
from tabaudit.sources.csv_lines import accepted_readings, classify_lines, file_summary, rejected_lines
from tabaudit.sources.pandas_io import ResultTooLarge, from_pandas, to_pandas
from tabaudit.sources.tables import output_path, read_table, shared_dir, write_table

__all__ = [
    "ResultTooLarge",
    "accepted_readings",
    "classify_lines",
    "drop_index_column",
    "file_summary",
    "from_pandas",
    "output_path",
    "read_csv",
    "read_csv_pandas_api",
    "read_table",
    "rejected_lines",
    "shared_dir",
    "to_pandas",
    "write_table",
]
