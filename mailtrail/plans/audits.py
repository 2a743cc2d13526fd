"""Data quality audits for the feeds, loads and event table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailtrail.reports import audits
from mailtrail.sources.tables import (
    mail_files,
    mail_lines,
    mail_log,
    mail_records,
    mail_requests,
)


def request_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests without events, events without a request, and duplicate requests."""
    return audits.request_reconciliation(
        mail_requests(spark, data_dir), mail_log(spark, data_dir)
    )


def file_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each landed file with its bucket, name, record count and time range."""
    return audits.file_lineage(mail_records(spark, data_dir))


def file_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that are pending, were loaded twice or are missing."""
    return audits.file_load_audit(
        mail_files(spark, data_dir), mail_log(spark, data_dir)
    )


def folder_class_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each record's source folder with its declared event class."""
    return audits.folder_class_audit(mail_records(spark, data_dir))


def log_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality issues in the event table by event class."""
    return audits.log_quality_report(mail_log(spark, data_dir))


def load_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the record count, file count and lateness of each hourly load."""
    return audits.load_run_report(mail_log(spark, data_dir))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find JSON keys that the input schema silently drops."""
    return audits.schema_drift_report(mail_lines(spark, data_dir))


def payload_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload keys and their JSON types by event class."""
    return audits.payload_key_profile(mail_log(spark, data_dir))
