"""A summary of all fact and history table checks, for nightly monitoring."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.model.star import DIMENSIONS, Star
from salesmart.operators.relational import union_with_labels, union_all
from salesmart.quality import integrity
from salesmart.quality.history import audit_customer_history
from salesmart.schemas import FACT_SALES, required_columns


def _select_issue_counts(
    df: DataFrame, issue: Column | str, occurrences: Column | str
) -> DataFrame:
    return df.select(issue, occurrences).toDF("issue", "occurrences")


def _count_fact_violations(star: Star) -> DataFrame:
    """Count orphaned keys, missing values and incorrect amounts in a single scan.

    Each line explodes into one row per foreign key and one per violated rule; an anti join then
    removes the keys that exist in their dimension.
    """

    def make_entry(issue: str, key: Column) -> Column:
        return F.struct(F.lit(issue).alias("issue"), key.cast("long").alias("key"))

    rules = {f"missing_{name}": F.isnull(name) for name in required_columns(FACT_SALES)}
    for name, expected in integrity.expected_amounts().items():
        rules[f"wrong_{name}_amount"] = F.col(f"{name}_amount") != expected
    dims = {f"orphaned_{dim.key}": dim for dim in DIMENSIONS}
    entries = [make_entry(issue, F.col(dim.key)) for issue, dim in dims.items()]
    entries += [
        F.when(failed, make_entry(issue, F.lit(None)))
        for issue, failed in rules.items()
    ]
    exploded = (
        star.lines().select(F.inline(F.array(*entries))).where("issue IS NOT NULL")
    )
    dim_keys = {
        issue: star.members(dim).select(dim.key).toDF("key")
        for issue, dim in dims.items()
    }
    counts = exploded.groupBy("issue", "key").count()
    violations = counts.join(
        union_with_labels(dim_keys, "issue"), ["issue", "key"], "left_anti"
    )
    return _select_issue_counts(violations, "issue", "count")


def check_warehouse_health(star: Star, history: DataFrame) -> DataFrame:
    """Count the `occurrences` of each `issue` per table. A healthy warehouse returns no rows.

    `quality.integrity` and `quality.history` list the keys and rows behind each count.
    """
    duplicates = integrity.check_grain(star.lines())
    fact_issues = [
        _count_fact_violations(star),
        _select_issue_counts(duplicates, F.lit("repeated_order_id"), "row_count"),
    ]
    history_issues = _select_issue_counts(
        audit_customer_history(history), "issue", "occurrences"
    )
    issues_by_table = {
        "fact_sales": union_all(fact_issues),
        "dim_customer_scd2": history_issues,
    }
    return (
        union_with_labels(issues_by_table, "table_name")
        .groupBy("table_name", "issue")
        .agg(F.sum("occurrences").alias("occurrences"))
        .where("occurrences > 0")
    )
