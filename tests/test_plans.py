"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from mailtrail.plans.catalog import QUERIES
from tests.support import configured, physical_plan


@pytest.fixture
def plan_of(spark, sample_dir, no_broadcast):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield lambda name: physical_plan(QUERIES[name](spark, sample_dir))


@pytest.mark.parametrize("name", ["event_indicators", "feedback_recipients"])
def test_row_level_queries_avoid_shuffles_and_python_udfs(plan_of, name):
    assert not re.search("Exchange|Python|Pandas|Arrow", plan_of(name))


def test_region_funnel_prunes_columns_and_aggregates_before_shuffle(plan_of):
    plan = plan_of("region_funnel")
    assert re.findall(r"ReadSchema: struct<(.*)>", plan) == [
        "message_id:string,region:string",
        "event_class:string,message_id:string",
    ]
    assert set(re.findall(r"Exchange .*\n\W*(\w+)", plan)) == {"HashAggregate"}
    assert "Broadcast" not in plan


def test_event_class_filter_is_pushed_down(plan_of):
    assert re.search(
        r"PushedFilters: \[.*EqualTo\(event_class,click\)", plan_of("top_links")
    )


def test_top_n_applies_partial_limit_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of("top_subjects"))


@pytest.mark.parametrize("name", ["click_open_attribution", "soft_bounce_streaks"])
def test_running_totals_scan_events_once(spark, sample_dir, name):
    result_df = QUERIES[name](spark, sample_dir)
    result_df.collect()
    final_plan = physical_plan(result_df).partition("== Initial Plan ==")[0]
    assert final_plan.count("FileScan") == 1
