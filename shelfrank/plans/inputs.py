"""Jobs that check the inputs before any work starts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfrank.plans.common import open_sources
from shelfrank.sources import checks


def input_schema_check(spark: SparkSession, root: str) -> DataFrame:
    """Every declared column of the twelve sources: present, type as read, required.

    Fails when a required column is absent; logs with missing columns are
    marked skipped for the jobs that would use them.
    """
    return checks.input_schema_report(open_sources(spark, root))


def source_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of every source table."""
    return checks.source_row_counts(open_sources(spark, root))
