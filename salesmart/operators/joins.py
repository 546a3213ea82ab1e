"""Joins from a large, possibly skewed table to a lookup table of any size."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.skew import HotKeys, fits_broadcast


def join_on(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
    where: Column | None = None,
) -> DataFrame:
    """Equi-join two DataFrames, keeping the left side's key columns and column order.

    With `null_safe`, null keys match each other. `where` is an additional join condition.
    """
    aliases = {key: f"_right_{key}" for key in join_keys}
    eq_op = "<=>" if null_safe else "="
    conditions = [
        F.expr(f"`{key}` {eq_op} `{right_key}`") for key, right_key in aliases.items()
    ]
    if where is not None:
        conditions.append(where)
    joined_df = left.join(
        right.withColumnsRenamed(aliases), reduce(operator.and_, conditions), how
    )
    return joined_df.drop(*aliases.values())


def find_hot_join_keys(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> HotKeys:
    """Return the join keys to salt, or none if `df` is streaming or the lookup can be broadcast."""
    if df.isStreaming or fits_broadcast(lookup_df):
        return HotKeys.none()
    return HotKeys.find(df, join_keys)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
    where: Column | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join `df` to a lookup table with a skew-resistant inner, left, semi or anti join.

    A lookup within the broadcast threshold is broadcast. A larger one is shuffled: the `hot` keys
    of `df` (detected by sampling if not given) are salted, and their lookup rows are replicated
    per salt. Prefer `join_on` for data already aggregated by the join key, as it has no hot keys.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be joined as {how!r}")
    join_keys = [on] if isinstance(on, str) else list(on)
    hot = hot or find_hot_join_keys(df, lookup_df, join_keys)
    if hot.parts:
        df = df.withColumn("_salt", hot.salt())
        lookup_df = lookup_df.withColumn("_salt", F.explode(hot.all_salts()))
        join_keys.append("_salt")
    elif fits_broadcast(lookup_df):
        lookup_df = F.broadcast(lookup_df)
    return join_on(
        df, lookup_df, join_keys, how, null_safe=null_safe, where=where
    ).drop("_salt")


def find_unmatched(df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
    """Return the rows with no match in `lookup_df`, including rows with a null join key."""
    return lookup_join(df, lookup_df.select(join_key), join_key, "left_anti")
