"""Compare the skew-aware operators with Spark's built-ins on data with one hot key."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from salesmart.operators.joins import find_unmatched, lookup_join
from salesmart.operators.ordering import (
    assign_surrogate_keys,
    rank_by,
    running_total,
    top_n,
)
from salesmart.operators.relational import (
    filter_above_average,
    keep_first,
    overlay,
    union_with_labels,
)
from salesmart.operators.skew import HotKeys, fits_broadcast
from salesmart.operators.subtotals import cube_grouping_sets, aggregate_grouping_sets
from tests.support import (
    collect_multiset,
    create_df,
    settings,
    collect_tuples,
    without_broadcasts,
)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with key 0 in half its rows, plus null keys, null values and ties."""
    return spark.range(0, 16_000, numPartitions=16).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 101 != 0 THEN id % 997 END AS key",
        "nullif(id % 3, 0) AS label",
        "CAST(CASE WHEN id % 5 = 0 THEN 0 WHEN id % 7 != 0 THEN hash(id) % 5000 / 4 END"
        " AS decimal(18, 2)) AS value",
    )


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_builtin_join(spark, skewed, how, null_safe):
    lookup_df = spark.range(600).selectExpr(
        "int(nullif(id % 500, 3)) AS key", "id AS found"
    )
    condition = (
        skewed.key.eqNullSafe(lookup_df.key)
        if null_safe
        else skewed.key == lookup_df.key
    )
    with without_broadcasts(spark):
        salted_df = lookup_join(skewed, lookup_df, "key", how, null_safe=null_safe)
        assert collect_multiset(salted_df) == collect_multiset(
            skewed.join(lookup_df, condition, how).drop(lookup_df.key)
        )


def test_salted_join_spreads_identical_hot_key_rows_across_partitions(spark, skewed):
    lookup_df = spark.range(1000).selectExpr("id AS key")
    with without_broadcasts(spark), settings(
        spark, {"spark.sql.adaptive.enabled": "false"}
    ):
        joined_df = lookup_join(skewed.select("key"), lookup_df, "key")
        partition_sizes = collect_multiset(joined_df.select(F.spark_partition_id()))
    assert max(partition_sizes.values()) < 0.2 * partition_sizes.total()


def test_only_small_lookups_fit_broadcast(spark):
    assert fits_broadcast(spark.range(1000))
    assert not fits_broadcast(spark.range(10**9))


def test_null_keys_are_unmatched(spark):
    df = create_df(spark, "key long", [(1,), (2,), (None,)])
    lookup_df = create_df(spark, "key long", [(1,), (None,)])
    assert set(collect_tuples(find_unmatched(df, lookup_df, "key"))) == {(2,), (None,)}


@pytest.mark.parametrize("within", [[], ["label"]])
def test_rank_by_matches_window_rank(skewed, within):
    expected = F.rank().over(Window.partitionBy(*within).orderBy(F.desc("value")))
    assert collect_multiset(
        rank_by(skewed, F.col("value"), within)
    ) == collect_multiset(skewed.select("*", expected))


def test_running_total_matches_window_sum(skewed):
    totals_df = running_total(
        skewed, F.col("value"), ["key"], F.expr("key div 50"), ["label"]
    )
    expected = F.sum("value").over(Window.partitionBy("label").orderBy("key"))
    assert collect_multiset(totals_df) == collect_multiset(skewed.select("*", expected))


def test_surrogate_keys_are_consecutive_by_batch_and_independent_of_partitioning(
    skewed,
):
    def collect_keyed_rows(df):
        keyed_df = assign_surrogate_keys(
            df.fillna(0), "sk", ["id"], F.lit(40), batch="label"
        )
        return sorted(collect_tuples(keyed_df.select("sk", "label", "id")))

    keys, batches, _ = zip(*collect_keyed_rows(skewed))
    assert list(keys) == list(range(41, 16_041))
    assert list(batches) == sorted(batches)
    assert collect_keyed_rows(skewed.repartition(3)) == collect_keyed_rows(skewed)


def test_top_n_truncates_ties_and_ranks_with_gaps(spark):
    df = create_df(
        spark, "name string, value long", zip("abcde", [10, 30, None, 30, 10])
    )
    top_df = top_n(df, "value", 3, ["name"], rank="rank")
    assert collect_tuples(top_df) == [("b", 30, 1), ("d", 30, 1), ("a", 10, 3)]


def test_subtotals_count_distinct_orders_across_groups(spark, skewed):
    lines_df = skewed.selectExpr(
        "coalesce(key, -id) AS order_id", "label", "id % 4 AS side", "value"
    )
    with without_broadcasts(spark):
        hot_orders = HotKeys.find(lines_df, ["order_id"])
    assert hot_orders.parts
    cube_df = aggregate_grouping_sets(
        lines_df, cube_grouping_sets(["label", "side"]), {"sum": "value"}, hot_orders
    )
    expected_df = lines_df.cube("label", "side").agg(
        F.grouping_id(), F.count("*"), F.sum("value"), F.count_distinct("order_id")
    )
    assert collect_multiset(cube_df) == collect_multiset(expected_df)


def test_keep_first_sorts_nulls_first_and_deduplicates_null_keys(spark):
    df = create_df(
        spark, "key long, value long", [(1, 5), (1, None), (None, 2), (None, 1)]
    )
    assert set(collect_tuples(keep_first(df, ["key"], ["value"]))) == {
        (1, None),
        (None, 1),
    }


def test_overlay_upserts_by_key(spark):
    target_df = create_df(spark, "key long, value long", [(1, 1), (None, 1)])
    updates_df = create_df(spark, "key long, value long", [(None, 9), (3, None)])
    assert set(collect_tuples(overlay(target_df, updates_df, ["key"]))) == {
        (1, 1),
        (None, 9),
        (3, None),
    }


def test_filter_above_average_is_strict_and_includes_rows_outside_baseline(spark):
    df = spark.range(6)
    assert sorted(collect_tuples(filter_above_average(df, df.id, df.id < 5))) == [
        (3,),
        (4,),
        (5,),
    ]
    assert filter_above_average(df, df.id, df.id < 0).isEmpty()


def test_union_with_labels_tags_rows_by_source(spark):
    union_df = union_with_labels({"a": spark.range(1), "b": spark.range(2)}, "part")
    assert sorted(collect_tuples(union_df)) == [("a", 0), ("b", 0), ("b", 1)]
