"""Checks for keys, required columns, grain and amounts, and helpers that enforce them."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType

from salesmart.functions.dates import month_key
from salesmart.functions.money import extended_price, or_zero, total
from salesmart.model.star import CUSTOMER, DIMENSIONS, PRODUCT, Dimension, Star
from salesmart.operators.relational import union_with_labels, group_by_all_labels
from salesmart.operators.skew import HotKeys, flag_possible_duplicates
from salesmart.schemas import required_columns

# A load fails on orphans in these dimensions. Unknown reps, regions and dates are only reported.
ENFORCED_DIMENSIONS = (CUSTOMER, PRODUCT)

# The lines of one order share these columns.
ORDER_HEADER_COLUMNS = ("date_key", "customer_key", "sales_rep_key")


class IntegrityError(ValueError):
    """Rows failed an integrity check and were not published. `violations` counts them by rule."""

    def __init__(self, violations: Mapping[str, int]):
        super().__init__(
            ", ".join(f"{rule}: {count}" for rule, count in violations.items())
        )
        self.violations = dict(violations)


def raise_on_violations(counts: DataFrame) -> None:
    """Raise `IntegrityError` if any (rule, count) row in `counts` has a count above 0."""
    violations = {rule: count for rule, count in counts.collect() if count}
    if violations:
        raise IntegrityError(violations)


def find_orphan_keys(
    star: Star, dimensions: Sequence[Dimension] = DIMENSIONS
) -> DataFrame:
    """Return each foreign key missing from its dimension, with its row count and revenue.

    All key columns are pre-aggregated in one scan, so the join sees each key once despite any skew.
    """
    join_keys = ["key_column", "key_value"]
    fact_keys = (
        star.lines()
        .unpivot("net_amount", [dimension.key for dimension in dimensions], *join_keys)
        .groupBy(*join_keys)
        .agg(F.count("*").alias("row_count"), total("net_amount").alias("net_revenue"))
    )
    dim_keys = {
        dim.key: star.members(dim).select(dim.key).toDF("key_value")
        for dim in dimensions
    }
    return fact_keys.join(
        union_with_labels(dim_keys, "key_column"), join_keys, "left_anti"
    )


def check_referential_integrity(
    star: Star, dimensions: Sequence[Dimension] = ENFORCED_DIMENSIONS
) -> DataFrame:
    """Count the orphaned fact rows per dimension, including zero counts."""
    orphans = find_orphan_keys(star, dimensions).select(
        F.concat(F.lit("orphaned_"), "key_column").alias("issue"), "row_count"
    )
    issues = group_by_all_labels(
        orphans, "issue", [f"orphaned_{dim.key}" for dim in dimensions]
    )
    return issues.agg(or_zero(F.sum("row_count")).alias("row_count"))


def flag_orphans(star: Star, *attributes: str) -> DataFrame:
    """Add `lacks_customer`, `lacks_product` and those dimensions' `attributes` to fact lines."""
    lines = star.lines()
    for dimension in ENFORCED_DIMENSIONS:
        flag = dimension.table.replace("dim_", "lacks_")
        members = star.members(dimension).select(
            dimension.key, *dimension.among(attributes)
        )
        lines = star.look_up(
            lines, members.withColumn(flag, F.lit(False)), dimension.key, "left"
        )
        lines = lines.withColumn(flag, F.isnull(flag))
    return lines


def count_orphans_by_month(star: Star) -> DataFrame:
    """Count all fact rows and those with an unknown customer or product, per `month_key`."""
    lacks_customer = F.col("lacks_customer")
    lacks_product = F.col("lacks_product")
    by_month = flag_orphans(star).groupBy(month_key().alias("month_key"))
    return by_month.agg(
        F.count("*").alias("row_count"),
        F.count_if(lacks_customer).alias("orphaned_customer_rows"),
        F.count_if(lacks_product).alias("orphaned_product_rows"),
        F.count_if(lacks_customer | lacks_product).alias("orphaned_rows"),
    )


def check_not_null(df: DataFrame, schema: StructType) -> DataFrame:
    """Count the nulls in each required column, since Parquet does not enforce the constraint."""
    required = required_columns(schema)
    counts = df.agg(
        F.count("*").alias("row_count"),
        *[F.count_if(F.col(name).isNull()).alias(name) for name in required],
    )
    return counts.unpivot("row_count", required, "column_name", "null_count").select(
        "column_name",
        "row_count",
        "null_count",
        (F.col("null_count") == 0).alias("passed"),
    )


def check_primary_key(df: DataFrame, key: str) -> DataFrame:
    """Count the rows with a null `key` and those with a duplicate `key`."""
    has_key = F.col(key).isNotNull()
    count = F.col("count")
    rules = {f"missing_{key}": ~has_key, f"repeated_{key}": has_key & (count > 1)}
    agg_exprs = [
        or_zero(F.sum(F.when(cond, count))).alias(rule) for rule, cond in rules.items()
    ]
    return (
        df.groupBy(key)
        .count()
        .agg(*agg_exprs)
        .unpivot([], list(rules), "issue", "row_count")
    )


def check_grain(
    df: DataFrame,
    key: str = "order_id",
    header_cols: Sequence[str] = ORDER_HEADER_COLUMNS,
) -> DataFrame:
    """Return the duplicate keys, with their counts of rows, distinct rows and distinct headers.

    Unique keys are filtered out first. Aggregation then runs in stages, so neither a hot key nor
    its exact duplicates are concentrated in a single task.
    """
    return (
        flag_possible_duplicates(df, key, HotKeys.find(df, [key]))
        .where("may_repeat")
        .groupBy(*df.columns)
        .agg(F.count("*").alias("row_count"))
        .groupBy(key, *header_cols)
        .agg(F.sum("row_count").alias("row_count"), F.count("*").alias("distinct_rows"))
        .groupBy(key)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("distinct_rows").alias("distinct_rows"),
            F.count("*").alias("distinct_headers"),
        )
        .where("row_count > 1")
    )


def expected_amounts() -> dict[str, Column]:
    """Return expressions that recompute a line's gross and net amounts from its other columns."""
    return {
        "gross": extended_price(),
        "net": (F.col("gross_amount") - F.col("discount_amount")).cast(
            DecimalType(38, 2)
        ),
    }


def audit_fact_amounts(fact: DataFrame) -> DataFrame:
    """Return one row per line and violated rule: gross = quantity * price, net = gross - discount.

    A rule is checked only where all its inputs are non-null.
    """
    expected = expected_amounts()
    comparisons = [
        F.struct(
            F.lit(rule).alias("broken_rule"),
            F.col(f"{rule}_amount").alias("stored_amount"),
            amount.alias("expected_amount"),
        )
        for rule, amount in expected.items()
    ]
    gross_mismatch, net_mismatch = (
        F.col(f"{rule}_amount") != amount for rule, amount in expected.items()
    )
    return (
        fact.where(gross_mismatch | net_mismatch)
        .select("order_id", "date_key", "product_key", F.inline(F.array(*comparisons)))
        .where("stored_amount != expected_amount")
    )
