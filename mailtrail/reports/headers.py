"""Reports on the fields of the mail struct that the flat schema omits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    get,
    lit,
    stack,
    trim,
    when,
    zeroifnull,
)

from mailtrail.folders import materialize
from mailtrail.functions.addresses import empty_to_null, extract_domain, normalized
from mailtrail.operators.graph import find_roots
from mailtrail.operators.joins import lookup_join
from mailtrail.operators.recipients import explode_addresses
from mailtrail.operators.rows import filter_not_null


def message_tags(records: DataFrame) -> DataFrame:
    """Return one row per message, tag and value. Tags without values get a null value."""
    return (
        filter_not_null(_extract_mail_fields(records), "message_id")
        .select("message_id", explode("tags").alias("tag", "tag_values"))
        .select("message_id", "tag", explode_outer("tag_values").alias("tag_value"))
        .distinct()
    )


def header_send_ids(records: DataFrame) -> DataFrame:
    """Extract each record's send ID and unsubscribe link from the first matching headers."""

    def first_header_value(name: str) -> Column:
        return empty_to_null(trim(get(_header_values(name), 0)))

    return _extract_mail_fields(records).select(
        "record_id",
        "message_id",
        first_header_value("x-send-id").alias("send_id"),
        first_header_value("list-unsubscribe").alias("unsubscribe"),
        zeroifnull(array_size("headers")).alias("header_count"),
        col("headersTruncated").alias("truncated"),
    )


def message_recipients(records: DataFrame) -> DataFrame:
    """Return one row per message and address, distinguishing visible from blind recipients."""
    address_lists = stack(
        lit(2), lit(False), "destination", lit(True), "commonHeaders.to"
    )
    recipients = filter_not_null(_extract_mail_fields(records), "message_id").select(
        "message_id", address_lists.alias("visible", "entries")
    )
    return (
        explode_addresses(recipients, "entries")
        .groupBy("message_id", "address")
        .agg(
            extract_domain(col("address")).alias("domain"),
            bool_or(~col("visible")).alias("in_envelope"),
            bool_or("visible").alias("in_header"),
        )
    )


def reply_threads(records: DataFrame) -> DataFrame:
    """Return each message with its parent, thread root, depth and thread size.

    A reply to an unknown message or to itself starts a new thread. Messages in a cycle, or whose
    parent chain leads into one, have no thread.
    """
    mail_fields = filter_not_null(
        _extract_mail_fields(records).withColumn(
            "header_id", col("commonHeaders.messageId")
        ),
        "header_id",
    )
    messages = mail_fields.select("header_id").distinct()
    candidate_parents = (
        mail_fields.select(
            "header_id", explode(_header_values("in-reply-to")).alias("parent_id")
        )
        .withColumn("parent_id", trim("parent_id"))
        .filter("parent_id != header_id")
    )
    parents = materialize(
        lookup_join(
            candidate_parents, messages.toDF("parent_id"), ["parent_id"], "left_semi"
        )
        .groupBy("header_id")
        .agg(F.min("parent_id").alias("parent_id")),
        "parents",
    )

    replies = find_roots(parents.toDF("node", "parent")).toDF(
        "header_id", "root_id", "depth"
    )
    thread_sizes = replies.groupBy("root_id").agg((count("*") + 1).alias("thread_size"))
    is_root = col("parent_id").isNull()
    threaded_messages = (
        messages.join(parents, "header_id", "left")
        .join(replies, "header_id", "left")
        .withColumns(
            {
                "root_id": when(is_root, col("header_id")).otherwise(col("root_id")),
                "depth": when(is_root, 0).otherwise(col("depth")),
            }
        )
        .withColumn("thread", coalesce("root_id", "header_id"))
    )
    with_thread_sizes = lookup_join(
        threaded_messages,
        thread_sizes.withColumnRenamed("root_id", "thread"),
        ["thread"],
        "left",
        weigh_by=replies.withColumnRenamed("root_id", "thread"),
    )
    thread_size = coalesce("thread_size", when(is_root, 1)).alias("thread_size")
    return with_thread_sizes.select(
        "header_id", "parent_id", "root_id", "depth", thread_size
    )


def _extract_mail_fields(records: DataFrame) -> DataFrame:
    mail_fields = records.select("record_id", "raw_event.mail.*")
    return mail_fields.withColumnRenamed("messageId", "message_id")


def _header_values(name: str) -> Column:
    return F.filter("headers", lambda header: normalized(header["name"]) == name)[
        "value"
    ]
