"""Temporary views for querying the tables and the message pivot with Spark SQL."""

from __future__ import annotations

from pyspark.sql import SparkSession

from mailtrail.operators.messages import event_indicators, message_pivot
from mailtrail.schema import TABLE_SCHEMAS
from mailtrail.sources.tables import has_table, read_table


def register_views(spark: SparkSession, data_dir: str) -> list[str]:
    """Register a temporary view for each table in `data_dir` and return all view names.

    If `mail_log` exists, also register the lazily derived `event_indicators` and `message_pivot`.
    """
    existing_tables = (
        name for name in TABLE_SCHEMAS if has_table(spark, data_dir, name)
    )
    views = {name: read_table(spark, data_dir, name) for name in existing_tables}
    if "mail_log" in views:
        views["event_indicators"] = event_indicators(views["mail_log"])
        views["message_pivot"] = message_pivot(views["mail_log"])
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)
