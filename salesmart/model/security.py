"""Row-level security and column masking.

These filters apply only when serving reports; they do not restrict direct access to the files.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.model.star import Star
from salesmart.operators.joins import lookup_join

# Roles with access to all rows. Managers see only their home region, and reps their own sales.
UNRESTRICTED_ROLES = ("engineer", "bi_developer", "executive")
MANAGER = "manager"
REP = "rep"

# Finance-only columns. Discount is included because net can be derived as gross minus discount.
CONFIDENTIAL_COLUMNS = ("discount_amount", "net_amount", "cost_amount")

# Maps each restricted access scope to its filter column and the tables to filter.
_ROW_SECURITY_RULES = {
    "region": ("region_key", ("fact_sales", "dim_customer", "dim_region")),
    "own": ("sales_rep_key", ("fact_sales", "dim_sales_rep")),
}
_ALL_TABLES = (
    "fact_sales",
    "dim_customer",
    "dim_product",
    "dim_sales_rep",
    "dim_region",
)


def resolve_access_grants(users_df: DataFrame, reps_df: DataFrame) -> DataFrame:
    """Return each user with their `access_scope` and the `region_key` or `sales_rep_key` it covers.

    The scope is 'all', 'region', 'own' or 'none'. Users are matched to reps by exact name, and
    ambiguous matches are denied access: all reps matching a manager must share one region, and
    a rep must have exactly one match.
    """
    has_single_region = (F.count("region_key") == F.count("*")) & (
        F.min("region_key") == F.max("region_key")
    )
    rep_lookup_df = reps_df.groupBy(F.col("rep_name").alias("user_name")).agg(
        F.when(has_single_region, F.min("region_key")).alias("region_key"),
        F.when(F.count("*") == 1, F.min("sales_rep_key")).alias("sales_rep_key"),
    )
    role = F.col("user_role")
    region_key = F.col("region_key")
    rep_key = F.col("sales_rep_key")
    access_scope = (
        F.when(role.isin(*UNRESTRICTED_ROLES), "all")
        .when(region_key.isNotNull(), "region")
        .when(rep_key.isNotNull(), "own")
        .otherwise("none")
    )
    return (
        lookup_join(users_df, rep_lookup_df, "user_name", "left")
        .withColumn("region_key", F.when(role == MANAGER, region_key))
        .withColumn("sales_rep_key", F.when(role == REP, rep_key))
        .withColumn("access_scope", access_scope)
    )


def mask_confidential(df: DataFrame, is_finance: bool | None) -> DataFrame:
    """Replace confidential columns with nulls of the same type for non-Finance users."""
    if is_finance:
        return df
    confidential_fields = [
        field for field in df.schema if field.name in CONFIDENTIAL_COLUMNS
    ]
    return df.withColumns(
        {c.name: F.lit(None).cast(c.dataType) for c in confidential_fields}
    )


def secure_for_user(star: Star, users_df: DataFrame, user_id: int) -> Star:
    """Apply a user's row-level security and column masking. Unknown users get empty tables.

    The underlying tables are filtered, so measures cannot bypass the restriction as with a slicer.
    """
    user_df = users_df.where(F.col("user_id") == user_id)
    grants = resolve_access_grants(user_df, star.tables["dim_sales_rep"]).take(2)
    if len(grants) != 1 or grants[0].access_scope == "none":
        return star.with_tables(
            **{name: star.tables[name].limit(0) for name in _ALL_TABLES}
        )
    grant = grants[0]
    if grant.access_scope in _ROW_SECURITY_RULES:
        key_col, tables = _ROW_SECURITY_RULES[grant.access_scope]
        row_filter = F.col(key_col) == grant[key_col]
        star = star.with_tables(
            **{name: star.tables[name].where(row_filter) for name in tables}
        )
    masked_df = mask_confidential(star.tables["fact_sales"], grant.is_finance)
    return star.with_tables(fact_sales=masked_df)
