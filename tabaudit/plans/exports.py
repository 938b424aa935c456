"""Jobs over the raw text lines of the hourly air-quality CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabaudit.plans.common import load
from tabaudit.sources.csv_lines import accepted_readings, file_summary, rejected_lines

LINES = "air_csv_lines"


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw lines of the CSV exports."""
    return load(spark, data_dir, LINES)


def air_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted export lines as typed readings: file, line, station and the ten columns."""
    return accepted_readings(lines(spark, data_dir))


def air_csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected export lines with the first reason that applies."""
    return rejected_lines(lines(spark, data_dir))


def csv_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One bookkeeping row per export: station, header shape, marks and line counts."""
    return file_summary(lines(spark, data_dir))
