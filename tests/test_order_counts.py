"""Test that order counts are exact and use bounded memory. All order lines are synthetic."""

import pytest
from pyspark.sql import functions as F

from salesmart.measures import evaluate
from salesmart.model.star import Star
from salesmart.operators.skew import estimate_sort_partitions
from salesmart.session import shuffle_partitions
from tests.support import collect_multiset, settings, without_broadcasts


def hash_table_sizes(plan) -> list[int]:
    """Return the output row count of each aggregate node in an executed plan."""
    children = [plan.children().apply(i) for i in range(plan.children().size())]
    node_sizes = (
        [plan.metrics().apply("numOutputRows").value()]
        if "Aggregate" in plan.nodeName()
        else []
    )
    return node_sizes + [size for child in children for size in hash_table_sizes(child)]


def test_aggregations_do_not_buffer_one_row_per_order(spark):
    fact_df = spark.range(0, 30_000, numPartitions=4).selectExpr(
        "id div 3 AS order_id",
        "id % 2 AS region_key",
        "CAST(2 AS decimal(18,2)) AS net_amount",
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        totals_df = evaluate(
            Star({"fact_sales": fact_df}),
            ["order_count", "net_revenue"],
            ["region_key"],
        )
        assert sorted(totals_df.collect()) == [(0, 10_000, 30_000), (1, 10_000, 30_000)]
        assert (
            0
            < max(hash_table_sizes(totals_df._jdf.queryExecution().executedPlan()))
            < 1_000
        )


@pytest.mark.parametrize("by", [[], ["region_key"]])
def test_order_count_is_exact_with_skewed_null_and_shared_ids(spark, by):
    fact_df = spark.range(0, 30_000, numPartitions=6).selectExpr(
        "CASE id % 4 WHEN 0 THEN -1 WHEN 1 THEN NULL ELSE id div 16 END AS order_id",
        "nullif(id % 3, 0) AS region_key",
    )
    with without_broadcasts(spark):
        star = Star({"fact_sales": fact_df})
        assert star.hot_orders().parts
        actual = collect_multiset(
            star.totals(by, F.count("*").alias("lines"), orders=True)
        )
    assert actual == collect_multiset(
        fact_df.groupBy(*by).agg(F.count("*"), F.count_distinct("order_id"))
    )


def test_sort_partition_count_scales_with_table_size(spark):
    small_df = spark.range(10**9)
    large_df = spark.range(10**10)
    assert estimate_sort_partitions(large_df) == pytest.approx(
        10 * estimate_sort_partitions(small_df), rel=0.01
    )
    assert estimate_sort_partitions(
        small_df.join(spark.range(100), "id")
    ) == estimate_sort_partitions(small_df)
    unknown_size_df = spark.createDataFrame(
        spark.sparkContext.parallelize([(1,)]), "id long"
    )
    assert estimate_sort_partitions(unknown_size_df) == shuffle_partitions(spark)
