"""Tests that skew-resistant operators match Spark's built-ins and spread hot keys across partitions."""

import time

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, lit, percentile

from mailtrail.operators import running
from mailtrail.operators.joins import HotKeys, lookup_join, bloom_prefilter
from mailtrail.operators.percentiles import exact_percentiles
from mailtrail.operators.running import MAX, SUM, with_running_aggregate
from tests.support import (
    assert_df_equal,
    configured,
    physical_plan,
    rows_per_task,
    collect_tuples,
)

ROW_COUNT = 30_000


def skewed(spark):
    """Build a skewed DataFrame: a third of rows share one key, a sixth have a null key, the rest rare keys."""
    key = expr(
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 6 != 1 THEN concat('k', id div 4) END"
    )
    value = expr("nullif(pmod(hash(id), 1000), 7)")
    return spark.range(ROW_COUNT).select(key.alias("key"), "id", value.alias("value"))


def lookup(spark):
    keys_df = skewed(spark).select("key").distinct()
    return keys_df.filter("key IS NULL OR key NOT LIKE '%5'").withColumn(
        "found", F.hash("key")
    )


def assert_balanced(df):
    counts = rows_per_task(df)
    assert max(counts) < 0.25 * sum(counts)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, no_broadcast, how):
    salted_df = lookup_join(skewed(spark), lookup(spark), ["key"], how)
    assert "_lane" in physical_plan(salted_df)
    assert collect_tuples(salted_df) == collect_tuples(
        skewed(spark).join(lookup(spark), "key", how)
    )


def test_lookup_join_spreads_exact_duplicates_across_partitions(
    spark, no_broadcast, fixed_partitions
):
    duplicates_df = skewed(spark).repartition(64, "id").select("key")
    joined_df = lookup_join(duplicates_df, lookup(spark), ["key"], "left")
    assert_balanced(joined_df.filter("found IS NULL OR found != 0"))


def test_lookup_join_skips_salting_without_hot_keys(spark, no_broadcast):
    plan = physical_plan(
        lookup_join(spark.range(ROW_COUNT), spark.range(ROW_COUNT), ["id"])
    )
    assert "_lane" not in plan and "Broadcast" not in plan


def test_single_sample_detects_hot_keys_for_multiple_joins(spark):
    keys_df = skewed(spark).select(
        explode(array("key", expr("string(id % 2)"))).alias("key")
    )
    expected_df = spark.sql(
        "SELECT xxhash64(col) FROM explode(array('hot', NULL, '0', '1'))"
    )
    assert set(zip(HotKeys(keys_df, ["key"], joins=2).hashes)) == set(
        collect_tuples(expected_df)
    )


def test_bloom_prefilter_keeps_all_matches_with_few_false_positives(spark):
    matching_df = skewed(spark).filter("key IS NULL OR key LIKE '%77'")
    filtered_rows = set(
        collect_tuples(bloom_prefilter(skewed(spark), matching_df, ["key"]))
    )
    assert filtered_rows >= set(collect_tuples(matching_df))
    assert len(filtered_rows) < matching_df.count() + 20


@pytest.mark.parametrize("fold", [SUM, MAX], ids=["sum", "max"])
@pytest.mark.parametrize("thinned", [False, True], ids=["all rows", "thinned"])
def test_running_aggregate_matches_window_function(
    spark, fixed_partitions, monkeypatch, fold, thinned
):
    if thinned:
        monkeypatch.setattr(running, "_MAX_CANDIDATES", 0)
    df = skewed(spark)
    value = col("id") % 1013
    order_by = ["value", "id"]
    actual_df = with_running_aggregate(
        df, "so_far", fold, value, ["key"], order_by, final="whole"
    )
    window = Window.partitionBy("key")
    agg_expr = fold.aggregate(value)
    expected_df = df.select(
        "*", agg_expr.over(window.orderBy(*order_by)), agg_expr.over(window)
    )
    assert collect_tuples(actual_df) == collect_tuples(expected_df)
    assert_balanced(actual_df.filter("so_far >= 0"))


def test_exact_percentiles_match_builtin_percentile(spark):
    quantiles = {"least": 0.0, "median": 0.5, "tail": 0.99, "greatest": 1.0}
    df = skewed(spark).filter("id < 3000")
    expected_df = (
        df.filter("value IS NOT NULL")
        .groupBy("key")
        .agg(
            count("*").alias("count"),
            *(
                percentile("value", quantile).alias(name)
                for name, quantile in quantiles.items()
            ),
        )
    )
    assert_df_equal(
        exact_percentiles(df, ["key"], "value", quantiles), expected_df.toArrow()
    )


def test_running_aggregate_is_planned_quickly_for_many_partitions(spark):
    with configured(spark, {"spark.sql.shuffle.partitions": "20000"}):
        numbered_df = with_running_aggregate(
            skewed(spark), "number", SUM, lit(1), ["key"], ["id"]
        )
        start = time.monotonic()
        physical_plan(numbered_df)
    assert time.monotonic() - start < 10
