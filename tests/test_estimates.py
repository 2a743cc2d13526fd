"""Tests that approximate queries stay within their error bounds of the exact results."""

import math

import pytest

from mailtrail.plans.catalog import QUERIES
from mailtrail.plans.sql import with_shared_ctes
from mailtrail.reports.estimates import sampled_region_funnel
from mailtrail.reports.funnels import region_funnel_rates
from mailtrail.sources.tables import mail_log, mail_requests
from tests.support import run_sql, collect_tuples


@pytest.fixture(params=["large_sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_reference_sql(statement, data_dir):
    return [
        tuple(row.values())
        for row in run_sql(with_shared_ctes(statement), data_dir).to_pylist()
    ]


def test_rolling_reach(spark, data_dir):
    expected = run_reference_sql(
        """
        WITH readers AS (
            SELECT DISTINCT account, day, address FROM addressed
            WHERE event_class IN ('open', 'click') AND completion_time IS NOT NULL
        )
        SELECT d.account, d.day, count(*) FILTER (r.day = d.day), count(DISTINCT address)
        FROM (SELECT DISTINCT account, day FROM readers) d
        JOIN readers r ON r.account = d.account AND r.day BETWEEN d.day - 6 AND d.day
        GROUP BY d.account, d.day
        """,
        data_dir,
    )
    actual = {
        row[:2]: row[2:]
        for row in collect_tuples(QUERIES["approx_rolling_reach"](spark, data_dir))
    }
    assert actual == {
        row[:2]: pytest.approx(row[2:], rel=0.05, abs=2) for row in expected
    }


def test_delivery_quantiles(spark, data_dir):
    values_by_account = dict(
        run_reference_sql(
            r"""
            SELECT account, list(millis::BIGINT)
            FROM (SELECT *, (payload -> 'processingTimeMillis')::VARCHAR AS millis FROM log)
            WHERE event_class = 'delivery'
                AND regexp_full_match(millis, '\d+') AND try_cast(millis AS BIGINT) IS NOT NULL
            GROUP BY account
            """,
            data_dir,
        )
    )
    for account, count, *estimates in collect_tuples(
        QUERIES["approx_delivery_quantiles"](spark, data_dir)
    ):
        values = values_by_account.pop(account)
        assert count == len(values) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            assert estimate in values
            assert (
                sum(value <= estimate for value in values)
                >= (quantile - 0.005) * count - 1
            )
            assert (
                sum(value < estimate for value in values)
                <= (quantile + 0.005) * count + 1
            )
    assert not values_by_account


def test_sampled_funnel_is_within_tolerance_and_deterministic(spark, data_dir):
    requests_df = mail_requests(spark, data_dir)
    log_df = mail_log(spark, data_dir)
    sampled_df = sampled_region_funnel(requests_df, log_df)
    expected = collect_tuples(
        region_funnel_rates(requests_df, log_df), *sampled_df.columns
    )
    actual = collect_tuples(sampled_df)

    assert [row[0] for row in actual] == [row[0] for row in expected]
    for estimates, counts in zip(actual, expected):
        for estimate, count in zip(estimates[1:], counts[1:]):
            assert abs(estimate - count) <= 15 * math.sqrt(count) + 30
    assert (
        collect_tuples(
            sampled_region_funnel(requests_df.union(requests_df), log_df.repartition(3))
        )
        == actual
    )
    assert (
        collect_tuples(sampled_region_funnel(requests_df, log_df, one_in=1)) == expected
    )
