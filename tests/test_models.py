"""Tests for model accuracy on holdout data and recovery of known patterns in synthetic data."""

import json
import random
from collections import Counter

import numpy as np
import pytest

from mailtrail.models.bounce_reasons import bounce_reason_templates
from mailtrail.models.propensity import OPEN_TARGET, score_messages, train_and_score
from mailtrail.models.scanners import detect_scanners, human_engagement
from mailtrail.models.segments import reseed_empty_clusters
from mailtrail.plans.catalog import QUERIES
from mailtrail.plans.sql import with_shared_ctes
from tests.support import (
    assert_df_equal,
    at,
    make_event,
    make_df,
    run_sql,
    collect_tuples,
)


def area_under_curve(labels, scores):
    positives = int(labels.sum())
    u_statistic = scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2
    return u_statistic / (positives * (len(labels) - positives))


@pytest.mark.parametrize(
    "name, among, label, prior",
    [
        ("open_propensity", "delivery", "open", 1),
        ("bounce_risk", "send", "bounce", 0.2),
    ],
)
def test_holdout_auc_is_comparable_to_address_rate_baseline(
    spark, large_sample_dir, name, among, label, prior
):
    statement = f"""
        SELECT
            message_id,
            coalesce(min(list_min(addresses)), '') AS address,
            min(handover) < TIMESTAMPTZ '2024-12-30 00:00:00Z' AS earlier,
            bool_or(event_class = '{label}')::INT AS label
        FROM log
        WHERE message_id IS NOT NULL
        GROUP BY message_id
        HAVING bool_or(event_class = '{among}') AND earlier IS NOT NULL
    """
    messages = (
        run_sql(with_shared_ctes(statement), large_sample_dir)
        .to_pandas()
        .set_index("message_id")
    )
    history = messages[messages.earlier].groupby("address").label
    holdout = messages[~messages.earlier].sort_index()
    baseline = holdout.address.map(
        (history.sum() + prior) / (history.count() + 2)
    ).fillna(prior / 2)

    result_df = QUERIES[name](spark, large_sample_dir).toDF(
        "message_id", "label", "score"
    )
    scored = result_df.toArrow().to_pandas().set_index("message_id").sort_index()
    assert scored.label.equals(holdout.label) and scored.score.between(0, 1).all()
    gain, baseline_gain = (
        area_under_curve(holdout.label, s) - 0.5 for s in (scored.score, baseline)
    )
    assert gain >= 0.95 * baseline_gain > 0


def test_saved_model_scores_new_messages_without_label_leakage(spark, tmp_path):
    def make_events(message_id, recipient, time, *event_classes):
        columns = {
            "mail_to": [f"{recipient}@example.test"],
            "mail_time": time.isoformat(),
        }
        return [
            make_event(event_class, message_id, **columns)
            for event_class in ("delivery", *event_classes)
        ]

    history = [
        row
        for n in range(30)
        for row in make_events(f"k{n}", "keen", at(days=-1), "open")
    ]
    history += [
        row for n in range(30) for row in make_events(f"i{n}", "idle", at(days=-1))
    ]
    train_and_score(
        make_df(spark, "mail_log", history), OPEN_TARGET, at(), str(tmp_path)
    )

    holdout = (
        make_events("keen", "keen", at())
        + make_events("new", "new", at())
        + make_events("idle", "idle", at())
    )
    holdout += make_events("idle but opened", "idle", at(), "open", "open", "click")
    scored_df = score_messages(
        make_df(spark, "mail_log", holdout), OPEN_TARGET, str(tmp_path)
    )
    scores = dict(collect_tuples(scored_df, "message_id", "score"))
    assert scores["keen"] > scores["new"] > scores["idle"] == scores["idle but opened"]


@pytest.mark.parametrize("tables", ["large_sample_dir", "odd_dir"])
def test_recipients_are_assigned_to_nearest_centroid(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rate_cols = ["open_rate", "click_rate"]
    result_df = QUERIES["recipient_segments"](spark, data_dir)
    statement = """
        SELECT address, avg(opened::INT) AS open_rate, avg(clicked::INT) AS click_rate
        FROM (
            SELECT
                address,
                bool_or(event_class = 'open') AS opened,
                bool_or(event_class = 'click') AS clicked
            FROM addressed
            WHERE message_id IS NOT NULL
            GROUP BY address, message_id
            HAVING bool_or(event_class = 'delivery')
        )
        GROUP BY address
        HAVING count(*) >= 3
    """
    assert_df_equal(
        result_df.drop("segment"), run_sql(with_shared_ctes(statement), data_dir)
    )

    recipients = result_df.toArrow().to_pandas()
    centroids = recipients.groupby("segment")[rate_cols].mean()
    assert list(centroids.sort_values(rate_cols).index) == [0, 1, 2, 3]
    distances = np.linalg.norm(
        recipients[rate_cols].values[:, None] - centroids.values, axis=2
    )
    assert (distances.argmin(axis=1) == recipients.segment).mean() >= 0.98


def test_empty_clusters_are_reseeded(spark):
    points = [(0.0, 0.0, 5), (0.1, 0.0, 5), (0.9, 0.0, 1), (1.0, 1.0, 1)]
    points_df = spark.createDataFrame(
        points, "open_rate double, click_rate double, count long"
    )
    centroids = reseed_empty_clusters(
        points_df.coalesce(1), [(0.5, 0.5), (9.0, 9.0), (9.0, 9.0)], 3
    )
    assert centroids == [(0.05, 0.0), (0.9, 0.0), (1.0, 1.0)]


def test_detects_scanners_even_when_timing_is_inconclusive(spark, tmp_path):
    rng, events = random.Random(0), []

    def make_open_event(message_id, seconds, ip, agent):
        payload = json.dumps({"ipAddress": ip, "userAgent": f"{agent}/1.0"})
        return make_event("open", message_id, at(seconds=seconds), event_data=payload)

    for n in range(300):
        if n % 10:
            events.append(make_event("delivery", f"m{n}", at()))
        if n % 2:
            seconds = 900 if rng.random() < 0.15 else 1
            events.append(
                make_open_event(f"m{n}", seconds, f"203.0.113.{n % 7}", "Guard")
            )
        if n % 3:
            seconds = 2 if rng.random() < 0.05 else 3600
            events.append(
                make_open_event(f"m{n}", seconds, f"10.0.{n % 40}.1", "Reader")
            )

    log_df = make_df(spark, "mail_log", events)
    classified_df = detect_scanners(log_df, str(tmp_path))
    prediction_counts = Counter(collect_tuples(classified_df, "agent", "is_machine"))
    assert prediction_counts == {("guard", True): 150, ("reader", False): 200}
    assert collect_tuples(
        human_engagement(log_df, classified_df), "opened", "human_opened"
    ) == [(250, 200)]


def bounce(diagnostic, days=0):
    recipients_json = json.dumps(
        [{"emailAddress": "ann@example.test", "diagnosticCode": diagnostic}]
    )
    return make_event("bounce", time=at(days=days), event_recipients=recipients_json)


def test_template_keeps_reason_repeated_per_recipient(spark):
    # Synthetic SMTP responses.
    reasons = ["blocked by policy", "mailbox full"]
    response_format = (
        "550 Delivery failed:\na@x.test {0}\nb@x.test {0}\n\thop 1 via mx.test"
    )
    responses = map(response_format.format, reasons)
    templates_df = bounce_reason_templates(
        make_df(spark, "mail_log", map(bounce, responses))
    )
    assert collect_tuples(templates_df, "template") == [
        (f"delivery failed: <address> {reason}",) for reason in reasons
    ]


def test_extracts_expected_bounce_reason_templates(spark):
    # Synthetic SMTP responses.
    events = [bounce(None), bounce("  ")]
    for n, letter in enumerate("abcdefghij"):
        relays = "".join(
            f"\n via relay{hop}.example.test" for hop in range(n % 2 * 500)
        )
        events += [
            bounce(
                f"smtp; 550 5.1.1 <{letter}@example.test> is unknown{relays}", 9 * n
            ),
            bounce(f"smtp; 452 4.2.2 Box is {n}00 kB over its quota", n),
            bounce(
                f"smtp; 554 5.7.1 blocked by list {letter * 3} until further notice", 80
            ),
        ]
    templates_df = bounce_reason_templates(make_df(spark, "mail_log", events))
    assert collect_tuples(templates_df, "code", "template", "bounces", "is_new") == [
        ("452 4.2.2", "box is <n> kb over its quota", 10, False),
        ("550 5.1.1", "<address> is unknown", 10, False),
        ("554 5.7.1", "blocked by list <*> until further notice", 10, True),
    ]


@pytest.mark.parametrize(
    "name", ["bounce_risk", "human_engagement", "bounce_reason_templates"]
)
def test_models_handle_edge_case_tables_without_broadcast(
    spark, odd_dir, no_broadcast, name
):
    assert QUERIES[name](spark, odd_dir).collect()
