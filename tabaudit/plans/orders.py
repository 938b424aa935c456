"""Profiles of the shared orders table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabaudit.operators.summaries import frequencies
from tabaudit.plans.common import load


def orders_status_priority_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency table of observed (status, priority) pairs of orders, sorted, NULL first."""
    return frequencies(load(spark, data_dir, "orders"), "o_orderstatus", "o_orderpriority")
