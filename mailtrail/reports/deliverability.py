"""Deliverability reports: bounces, complaints, sender reputation and suppression compliance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    exp,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from mailtrail.folders import materialize
from mailtrail.functions.addresses import extract_domain
from mailtrail.functions.events import (
    any_row,
    count_true_per_column,
    is_event_class,
    is_hard_bounce,
    is_soft_bounce,
    safe_divide,
    stage_counts,
    stage_flags,
)
from mailtrail.functions.times import event_timestamp, trailing_days_window, utc_day
from mailtrail.operators.joins import lookup_join
from mailtrail.operators.messages import with_event_time
from mailtrail.operators.recipients import (
    suppression_events,
    explode_addresses,
    explode_domains,
    outcomes_by_address,
)
from mailtrail.operators.rows import filter_not_null, with_share
from mailtrail.operators.running import SUM, with_running_aggregate


def domain_deliverability(log: DataFrame) -> DataFrame:
    """Count messages sent, delivered, bounced and complained about per recipient domain."""
    return (
        explode_domains(filter_not_null(log, "message_id"))
        .groupBy("domain", "message_id")
        .agg(*stage_flags(), any_row(is_hard_bounce()).alias("hard_bounced"))
        .groupBy("domain")
        .agg(
            *count_true_per_column(
                ["sent", "delivered", "bounced", "hard_bounced", "complained"]
            )
        )
        .withColumn("bounce_rate", safe_divide("bounced", "sent"))
    )


def domain_bounce_spikes(
    log: DataFrame,
    days: int = 28,
    min_rise: float = 0.1,
    false_alerts_per_day: float = 0.05,
) -> DataFrame:
    """Detect daily bounce rate spikes per recipient domain, relative to the previous `days` days.

    An attempt is one message to one domain, on the UTC day of its first delivery or bounce there.
    The rate must exceed the baseline by at least `min_rise`, and the increase must be statistically
    significant. `chance` bounds the probability of such an increase if the true rate is unchanged.
    It is the likelihood ratio of one pooled rate to two separate rates, which, unlike a z-score,
    also holds for small samples. Its threshold is Bonferroni-corrected for the number of domains
    tested that day.
    """
    outcomes = outcomes_by_address(
        filter_not_null(log, "message_id", "completion_time")
    )
    daily_counts = (
        outcomes.groupBy(extract_domain(col("address")).alias("domain"), "message_id")
        .agg(utc_day(F.min("completion_time")).alias("day"), *stage_flags(["bounced"]))
        .filter("domain != ''")
        .groupBy("domain", "day")
        .agg(count("*").alias("attempts"), *count_true_per_column(["bounced"]))
    )
    window = trailing_days_window("domain", "day", days + 1)
    baseline_cols = {
        f"earlier_{name}": F.sum(name).over(window) - col(name)
        for name in ("bounced", "attempts")
    }
    tested_days = materialize(
        daily_counts.withColumns(baseline_cols).filter("earlier_attempts > 0"), "days"
    )

    current = (col("bounced"), col("attempts"))
    baseline = tuple(map(col, baseline_cols))
    pooled_log_likelihood = _log_likelihood(
        current[0] + baseline[0], current[1] + baseline[1]
    )
    spike_candidates = tested_days.withColumns(
        {
            "bounce_rate": safe_divide("bounced", "attempts"),
            "usual_rate": safe_divide(*baseline_cols),
            "chance": exp(
                pooled_log_likelihood
                - _log_likelihood(*current)
                - _log_likelihood(*baseline)
            ),
        }
    ).filter(col("bounce_rate") >= col("usual_rate") + min_rise)
    return (
        lookup_join(spike_candidates, tested_days.groupBy("day").count(), ["day"])
        .filter(col("chance") * col("count") <= false_alerts_per_day)
        .select(*daily_counts.columns, "bounce_rate", "usual_rate", "chance")
    )


def feedback_breakdown(log: DataFrame) -> DataFrame:
    """Count messages per account and bounce or complaint type, with each type's share of its class.

    A type of '' means the service omitted the field, and 'none' means it sent an explicit null.
    """
    type_counts = (
        filter_not_null(log.filter(is_event_class("bounce", "complaint")), "message_id")
        .groupBy("account", "event_class", "event_type", "event_subclass")
        .agg(count_distinct("message_id").alias("messages"))
    )
    return with_share(type_counts, "messages", ["account", "event_class"])


def sender_reputation_rolling(log: DataFrame, days: int = 7) -> DataFrame:
    """Compute rolling bounce and complaint rates over `days` calendar days, per account and day.

    Mailbox providers base sender reputation on these rates. A message counts once per event class,
    on the day of its first such event. The window runs over daily aggregates, so large accounts
    don't cause skew.
    """
    stages = ("sent", "bounced", "complained")
    events = (
        filter_not_null(
            log.filter(is_event_class("send", "bounce", "complaint")),
            "account",
            "message_id",
        )
        .groupBy("account", "message_id", "event_class")
        .agg(F.min(event_timestamp()).alias("moment"))
    )
    daily_counts = (
        filter_not_null(events, "moment")
        .groupBy("account", utc_day("moment").alias("day"))
        .agg(*stage_counts(stages))
    )
    window = trailing_days_window("account", "day", days)
    rolling_counts = daily_counts.select(
        "account", "day", *(F.sum(stage).over(window).alias(stage) for stage in stages)
    )
    return rolling_counts.withColumns(
        {
            "bounce_rate": safe_divide("bounced", "sent"),
            "complaint_rate": safe_divide("complained", "sent"),
        }
    )


def sends_after_suppression(log: DataFrame) -> DataFrame:
    """Find messages sent to an address after a hard bounce or complaint.

    Only sends from the same account and strictly after the first suppression event are included.
    """
    keys = ["account", "address"]
    suppressed = (
        suppression_events(log)
        .groupBy(*keys)
        .agg(F.min("completion_time").alias("blocked_at"))
    )
    sends = explode_addresses(
        with_event_time(
            filter_not_null(log.filter(is_event_class("send")), "account", "message_id")
        )
    )
    return (
        lookup_join(sends.select(*keys, "message_id", "moment"), suppressed, keys)
        .filter(col("moment") > col("blocked_at"))
        .groupBy(*keys, "message_id", "blocked_at")
        .agg(F.min("moment").alias("sent_at"))
    )


def resend_candidates(log: DataFrame) -> DataFrame:
    """Find soft-bounced messages that are eligible for resending, per address.

    The address must have had a delivery from the same account after the message's last soft
    bounce, showing that it accepts mail again, and must not be on that account's suppression
    list. Messages eventually delivered to the address are excluded. Bounces and deliveries apply
    only to the addresses they list, not to every recipient of the message.
    """
    keys = ["account", "address"]
    events = filter_not_null(log, "account", "message_id", "completion_time")
    outcomes = outcomes_by_address(
        events.filter(is_event_class("delivery") | is_soft_bounce())
    )
    attempts = outcomes.groupBy(*keys, "message_id").agg(
        F.max(when(is_event_class("bounce"), col("completion_time"))).alias(
            "bounced_at"
        ),
        F.max(when(is_event_class("delivery"), col("completion_time"))).alias(
            "delivered_at"
        ),
    )
    deliverable_addresses = (
        outcomes.filter(is_event_class("delivery"))
        .groupBy(*keys)
        .agg(F.max("completion_time").alias("last_delivery"))
        .join(suppression_events(log).select(*keys).distinct(), keys, "left_anti")
    )
    failed_attempts = attempts.filter("delivered_at IS NULL").drop("delivered_at")
    joined = lookup_join(
        failed_attempts,
        deliverable_addresses,
        keys,
        weigh_by=outcomes.filter(is_event_class("bounce")),
    )
    return joined.filter("last_delivery > bounced_at")


def soft_bounce_streaks(log: DataFrame, min_attempts: int = 3) -> DataFrame:
    """Find streaks of at least `min_attempts` consecutive soft-bounced messages per address.

    Failures with the same running delivery count form a streak (gaps and islands). A streak is
    ongoing if that count equals the address's total deliveries.
    """
    outcomes = filter_not_null(
        log.filter(is_event_class("delivery") | is_soft_bounce()),
        "message_id",
        "completion_time",
    )
    attempts = (
        explode_addresses(outcomes)
        .groupBy("address", "message_id")
        .agg(F.min("completion_time").alias("time"), *stage_flags(["delivered"]))
    )
    attempts_with_counts = with_running_aggregate(
        attempts,
        "deliveries_before",
        SUM,
        col("delivered").cast("int"),
        keys=["address"],
        order=["time", "message_id"],
        final="deliveries",
    )
    return (
        attempts_with_counts.filter(~col("delivered"))
        .groupBy("address", "deliveries_before")
        .agg(
            min_by("message_id", struct("time", "message_id")).alias(
                "first_message_id"
            ),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
            count("*").alias("attempts"),
            (col("deliveries_before") == F.max("deliveries")).alias("ongoing"),
        )
        .filter(col("attempts") >= min_attempts)
        .drop("deliveries_before")
    )


def _log_likelihood(bounced: Column, attempts: Column) -> Column:
    """Return the binomial log-likelihood, up to a constant, at the maximum-likelihood rate."""
    terms = (
        when(n > 0, n * F.log(n / attempts)) for n in (bounced, attempts - bounced)
    )
    return sum(map(zeroifnull, terms), lit(0.0))
