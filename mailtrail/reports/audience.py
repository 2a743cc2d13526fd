"""Audience reports: recipient engagement, inactivity, cohort retention and shared-IP clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    lit,
    when,
)

from mailtrail.folders import materialize
from mailtrail.functions.events import (
    any_row,
    count_true_per_column,
    is_event_class,
    is_engagement,
    safe_divide,
    stage_flags,
)
from mailtrail.functions.times import utc_monday
from mailtrail.operators.graph import connected_components
from mailtrail.operators.joins import HotKeys, lookup_join
from mailtrail.operators.readings import get_read_events
from mailtrail.operators.recipients import explode_addresses
from mailtrail.operators.rows import filter_not_null


def recipient_engagement(log: DataFrame) -> DataFrame:
    """Return message counts by stage, sender count and last engagement time for each address.

    Events don't identify which recipient acted, so each is attributed to every address it lists.
    """
    stages = ("delivered", "opened", "clicked", "bounced", "complained")
    events = explode_addresses(filter_not_null(log, "message_id"))
    read_at = F.max(when(is_engagement(), col("completion_time"))).alias("read_at")
    profiles = (
        events.groupBy("address", "message_id")
        .agg(read_at, *stage_flags(stages))
        .groupBy("address")
        .agg(
            count("*").alias("messages"),
            *count_true_per_column(stages),
            F.max("read_at").alias("last_read"),
        )
    )
    sender_counts = events.groupBy("address").agg(
        count_distinct("account").alias("accounts")
    )
    open_rate = safe_divide("opened", "delivered").alias("open_rate")
    return profiles.join(sender_counts, "address").select(
        "address", "messages", "accounts", *stages, "last_read", open_rate
    )


def unengaged_recipients(log: DataFrame, min_unread: int = 5) -> DataFrame:
    """Find addresses with at least `min_unread` deliveries since their last open or click.

    Continuing to mail them harms sender reputation. If an address has never engaged, all of its
    deliveries count.
    """
    events = explode_addresses(filter_not_null(log, "message_id", "completion_time"))
    last_reads = (
        events.filter(is_engagement())
        .groupBy("address")
        .agg(F.max("completion_time").alias("last_read"))
    )
    delivery_events = events.filter(is_event_class("delivery"))
    deliveries = (
        delivery_events.groupBy("address", "message_id")
        .agg(F.min("completion_time").alias("delivered_at"))
        .drop("message_id")
    )
    return (
        lookup_join(
            deliveries, last_reads, ["address"], "left", weigh_by=delivery_events
        )
        .filter("last_read IS NULL OR delivered_at > last_read")
        .groupBy("address", "last_read")
        .agg(
            count("*").alias("unread"),
            F.min("delivered_at").alias("first_unread"),
            F.max("delivered_at").alias("last_unread"),
        )
        .filter(col("unread") >= min_unread)
    )


def cohort_retention(log: DataFrame) -> DataFrame:
    """Compute the share of addresses that open or click in each week after their first delivery.

    Both windows run over weekly aggregates, so highly active addresses don't cause skew.
    """
    relevant_events = log.filter(is_event_class("delivery", "open", "click"))
    events = explode_addresses(filter_not_null(relevant_events, "completion_time"))
    weekly_activity = events.groupBy(
        "address", utc_monday("completion_time").alias("week")
    ).agg(*stage_flags(["delivered"]), any_row(is_engagement()).alias("read"))
    first_delivery = F.min(when(col("delivered"), col("week")))
    return (
        weekly_activity.withColumn(
            "cohort_week", first_delivery.over(Window.partitionBy("address"))
        )
        .withColumn("week_no", (datediff("week", "cohort_week") / 7).cast("int"))
        .filter("week_no >= 0")
        .groupBy("cohort_week", "week_no")
        .agg(
            count_if("read").alias("active"),
            count_if(col("week_no") == 0).alias("joined"),
        )
        .withColumn(
            "cohort_size", F.sum("joined").over(Window.partitionBy("cohort_week"))
        )
        .filter("active > 0")
        .select("cohort_week", "week_no", "cohort_size", "active")
        .withColumn("retention", safe_divide("active", "cohort_size"))
    )


def reader_clusters(log: DataFrame, max_degree: int = 10) -> DataFrame:
    """Cluster addresses that open or click from shared IPs, directly or transitively.

    An IP with more than `max_degree` addresses is treated as a proxy, and an address with more
    than that many IPs as a mailing list. Neither implies that addresses are related, so their
    edges are ignored.
    """
    read_events = explode_addresses(filter_not_null(get_read_events(log, "ip"), "ip"))
    edges = materialize(read_events.select("address", "ip").distinct(), "links")
    hot_keys = HotKeys(
        edges.select(explode(array("ip", "address")).alias("end")), ["end"], joins=2
    )
    non_hub_edges = edges
    for node_col in ("ip", "address"):
        hubs = (
            edges.groupBy(node_col)
            .count()
            .filter(col("count") > max_degree)
            .select(node_col)
        )
        non_hub_edges = lookup_join(
            non_hub_edges, hubs, [node_col], "left_anti", weigh_by=hot_keys
        )

    min_address_per_ip = F.min("address").over(Window.partitionBy("ip"))
    components = connected_components(
        non_hub_edges.select(col("address").alias("a"), min_address_per_ip.alias("b"))
    )
    clusters = components.groupBy("group").agg(
        F.min("node").alias("cluster_id"), count("*").alias("cluster_size")
    )
    members = lookup_join(components, clusters, ["group"]).withColumnRenamed(
        "node", "address"
    )
    return (
        edges.select("address")
        .distinct()
        .join(members, "address", "left")
        .select(
            "address",
            coalesce("cluster_id", "address").alias("cluster_id"),
            coalesce("cluster_size", lit(1)).alias("cluster_size"),
        )
    )
