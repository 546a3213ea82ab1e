"""Detect hot keys and salt them to distribute their rows across tasks.

Detection uses a sample, which affects only load balancing and never the result.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from salesmart.session import shuffle_partitions

_SAMPLE_FRACTION = 0.01
# Salt buckets are hashed to tasks, so each must be well below one task's share to balance the load.
_PARTS_PER_TASK = 8
# Approximate ratio of the size of rows during a sort to their size in a compressed file.
_SORTS_PER_SPLIT = 8


def _estimated_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate of `df` is within the session's broadcast threshold."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return _estimated_bytes(df._jdf.queryExecution().optimizedPlan()) <= threshold


def estimate_sort_partitions(df: DataFrame) -> int:
    """Estimate a sort partition count that keeps partition size stable as source tables grow."""
    spark = df.sparkSession
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    size_bytes = sum(_estimated_bytes(leaves.apply(i)) for i in range(leaves.size()))
    is_size_unknown = size_bytes >= spark._jconf.defaultSizeInBytes()
    if is_size_unknown:
        return shuffle_partitions(spark)
    num_partitions = (
        size_bytes * _SORTS_PER_SPLIT // spark._jconf.filesMaxPartitionBytes() + 1
    )
    return max(num_partitions, spark.sparkContext.defaultParallelism)


@dataclass(frozen=True)
class HotKeys:
    """Salt bucket counts (`parts`) for hot keys, indexed by the key columns' hash (`digest`)."""

    digest: Column
    parts: dict[int, int]

    @classmethod
    def none(cls) -> "HotKeys":
        return cls(F.lit(0), {})

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Sample `df` for hot keys unless it is broadcastable. `df` should be cheap to compute."""
        return cls.find_each(df, [keys])[0]

    @classmethod
    def find_each(
        cls, df: DataFrame, key_sets: Sequence[Sequence[str]]
    ) -> list["HotKeys"]:
        """Detect hot keys for each of `key_sets` from a single sample.

        A key is hot if its share of the rows fills at least two salt buckets, so the total bucket
        count bounds how many keys are collected to the driver.
        """
        if fits_broadcast(df):
            return [cls.none() for _ in key_sets]
        # Cast so that equal keys hash the same on both sides of a join, even if their types differ.
        digests = [
            F.xxhash64(*[F.col(key).try_cast(df.schema[key].dataType) for key in keys])
            for keys in key_sets
        ]
        total_buckets = shuffle_partitions(df.sparkSession) * _PARTS_PER_TASK
        # Append a null digest to each row; its count gives the sample size.
        exploded_digests = F.posexplode(F.array(*digests, F.lit(None))).alias(
            "key_set", "digest"
        )
        sample_df = df.sample(_SAMPLE_FRACTION, seed=0).select(exploded_digests)
        counts_df = sample_df.groupBy("key_set", "digest").count()
        top_counts = counts_df.orderBy(F.desc("count")).take(
            len(key_sets) * total_buckets // 2 + 1
        )
        hot_keys = [cls(digest, {}) for digest in digests]
        for key_set_index, digest, count in top_counts:
            num_salts = count * total_buckets // top_counts[0]["count"]
            if digest is not None and num_salts > 1:
                hot_keys[key_set_index].parts[digest] = num_salts
        return hot_keys

    def is_hot(self) -> Column:
        return self.digest.isin(list(self.parts))

    def salt(self) -> Column:
        """Return the row's salt, which is 0 unless its key is hot.

        The salt is based on the input partition ID. Unlike a random number, it is stable across
        task retries; unlike a row hash, it also distributes exact duplicates.
        """
        return F.spark_partition_id() % self._part_count() if self.parts else F.lit(0)

    def all_salts(self) -> Column:
        """Return an array of all salt values for the row's key."""
        return F.sequence(F.lit(0), self._part_count() - 1)

    def _part_count(self) -> Column:
        entries = ", ".join(
            f"{digest}L, {count}" for digest, count in self.parts.items()
        )
        return F.when(self.is_hot(), F.expr(f"map({entries})")[self.digest]).otherwise(
            1
        )


def flag_possible_duplicates(
    df: DataFrame, key_col: str, hot_keys: HotKeys
) -> DataFrame:
    """Add a `may_repeat` flag that is false only for rows whose `key_col` value is unique.

    When most keys are unique, this single shuffle leaves few rows that still need grouping by key.
    """
    key_count = F.count("*").over(Window.partitionBy(key_col, "_part"))
    flagged_df = df.withColumn("_part", hot_keys.salt()).withColumn(
        "may_repeat", key_count > 1
    )
    return flagged_df.withColumn(
        "may_repeat", F.col("may_repeat") | hot_keys.is_hot()
    ).drop("_part")


def group_with_distinct_count(
    df: DataFrame,
    group_cols: Sequence[str],
    key_col: str,
    hot_keys: HotKeys,
    num_partitions: int,
) -> tuple[GroupedData, Column]:
    """Return `df` grouped by `group_cols`, and an aggregate counting distinct `key_col` values.

    With `count_distinct`, each task keeps a copy of all other aggregates for every key it sees.
    Instead, this sorts `num_partitions` partitions and counts each key's first row per group.
    Only the few `hot_keys`, whose rows are salted across tasks, still use `count_distinct`.
    """
    partition_cols = [key_col]
    should_count = F.col("_place") == 1
    if hot_keys.parts:
        df = df.withColumn("_part", hot_keys.salt())
        partition_cols = [key_col, "_part"]
        should_count &= ~hot_keys.is_hot()
    row_number = F.row_number().over(
        Window.partitionBy(*partition_cols, *group_cols).orderBy(key_col)
    )
    grouped = (
        df.repartition(num_partitions, *partition_cols)
        .withColumn("_place", row_number)
        .groupBy(*group_cols)
    )
    distinct_count = F.count(F.when(should_count, F.col(key_col)))
    if hot_keys.parts:
        distinct_count += F.count_distinct(F.when(hot_keys.is_hot(), F.col(key_col)))
    return grouped, distinct_count
