"""Tests for reports against hand-calculated expected results."""

import random

from mailtrail.reports.deliverability import domain_bounce_spikes, resend_candidates
from mailtrail.reports.timing import send_frequency_response, time_to_open_curve
from tests.support import (
    at,
    collect_dicts,
    make_event,
    make_df,
    make_outcome,
    collect_tuples,
)

ANN, BOB = "ann@one.test", "bob@two.test"


def test_resend_candidates_include_only_soft_bounced_recipients(spark):
    events = [
        make_outcome("bounce", "m1", at(), ANN, mail_to=[ANN, BOB]),
        make_outcome("delivery", "m1", at(), BOB, mail_to=[ANN, BOB]),
        make_outcome("bounce", "m2", at(), ANN, mail_to=[ANN, BOB]),
        make_outcome("delivery", "m2", at(hours=1), ANN, mail_to=[ANN, BOB]),
        make_outcome("delivery", "m3", at(days=1), ANN, BOB),
        make_outcome("bounce", "m4", at(days=2), ANN),
        make_outcome("delivery", "m5", at(days=3), BOB, mail_to=[ANN, BOB]),
    ]
    [row] = collect_dicts(resend_candidates(make_df(spark, "mail_log", events)))
    assert list(row.values()) == ["shop", ANN, "m1", at(), at(days=1)]

    events.append(make_outcome("bounce", "m6", at(days=9), ANN, event_type="permanent"))
    assert resend_candidates(make_df(spark, "mail_log", events)).collect() == []


def test_detects_bounce_spikes_on_first_day_without_false_positives(spark):
    rng, events = random.Random(0), []
    spike_rates = {("d0.test", 30): 0.6, ("d1.test", 20): 1.0}
    for domain_index in range(60):
        domain = f"d{domain_index}.test"
        daily_volume = 5 if domain_index % 2 else 40
        for day in range(40):
            for n in range(daily_volume):
                is_bounce = rng.random() < spike_rates.get((domain, day), 0.07)
                event_class = "bounce" if is_bounce else "delivery"
                events.append(
                    make_outcome(event_class, f"{day}-{n}", at(days=day), f"a@{domain}")
                )

    spikes_df = domain_bounce_spikes(make_df(spark, "mail_log", events))
    assert collect_tuples(spikes_df, "domain", "day") == [
        (name, at(days=day).date()) for name, day in spike_rates
    ]


def test_statistically_significant_increase_below_min_rise_is_not_a_spike(spark):
    events = [
        make_outcome(
            "bounce" if n < bounce_count else "delivery",
            f"{day}-{n}",
            at(days=day),
            ANN,
        )
        for day, bounce_count in enumerate([0, 100])
        for n in range(2000)
    ]
    log_df = make_df(spark, "mail_log", events)
    assert domain_bounce_spikes(log_df).collect() == []
    spikes_df = domain_bounce_spikes(log_df, min_rise=0.01)
    assert collect_tuples(spikes_df, "bounce_rate", "usual_rate") == [(0.05, 0)]


def test_right_censored_messages_do_not_lower_open_curve(spark):
    def make_events(message_id, delivery_hour, open_hour=None):
        event_hours = {"delivery": delivery_hour, "open": open_hour}
        return [
            make_event(event_class, message_id, at(hours=hours), etl_time=at(hours=10))
            for event_class, hours in event_hours.items()
            if hours is not None
        ]

    events = (
        make_events("soon", 0, 0.5)
        + make_events("late", 0, 5.5)
        + make_events("never", 0)
        + make_events("recent", 8)
    )
    # One of four messages is opened in hour 0. By hour 5, "recent" is censored and one of the two
    # still at risk is opened, so the Kaplan-Meier open rate is 1 - 3/4 * 1/2.
    assert collect_tuples(time_to_open_curve(make_df(spark, "mail_log", events))) == [
        ("shop", 0, 4, 1, 0.25),
        ("shop", 5, 2, 1, 0.625),
    ]


def test_recent_deliveries_use_seven_day_lookback(spark):
    delivery_days = {"a": 0, "b": 0, "c": 7, "d": 8, "e": 20}
    events = [
        make_event("delivery", message_id, at(days=day, hours=1))
        for message_id, day in delivery_days.items()
    ]
    events += [
        make_event("open", "a"),
        make_event("open", "c"),
        make_event("open", "c"),
        make_event("complaint", "d"),
    ]
    response_df = send_frequency_response(make_df(spark, "mail_log", events))
    assert collect_tuples(
        response_df, "recent_deliveries", "full_history", "open_rate", "complained"
    ) == [
        (0, False, 0.5, 0),
        (0, True, 0.0, 0),
        (1, True, 0.0, 1),
        (2, True, 1.0, 0),
    ]
