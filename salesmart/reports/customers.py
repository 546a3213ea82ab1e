"""Reports on changes in customers and their revenue over time."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.dates import floor_div
from salesmart.functions.money import or_zero
from salesmart.measures.core import aggregate, roll_up
from salesmart.model.star import CUSTOMER, DATE, Star
from salesmart.operators.joins import join_on
from salesmart.transforms.as_of import join_as_of

_VERSIONS_PER_BLOCK = 100_000


def _count_customers(customer_totals: DataFrame, *group_cols) -> DataFrame:
    """Roll up totals and count customers. Each customer must appear at most once per group."""
    return customer_totals.groupBy(*group_cols).agg(
        roll_up("line_count"),
        F.count("*").alias("customer_count"),
        roll_up("net_revenue"),
    )


def segment_revenue_then_and_now(star: Star, history: DataFrame) -> DataFrame:
    """Return yearly revenue by the customer's segment as of the sale date and current segment."""
    lines = join_as_of(
        star.known(DATE).lines("full_date", "year"), history, star.calendar, ["segment"]
    )
    customer_totals = lines.groupBy(
        "customer_key", "year", F.col("version.segment").alias("segment_then")
    ).agg(aggregate("line_count"), aggregate("net_revenue"))
    enriched_totals = star.attach(
        customer_totals, [CUSTOMER], ["segment"], aggregated=True
    )
    return _count_customers(
        enriched_totals, "year", "segment_then", F.col("segment").alias("segment_now")
    )


def region_shifts(star: Star) -> DataFrame:
    """Aggregate lines and revenue by the sale's stored region and the customer's current region."""
    customer_totals = star.totals(
        [CUSTOMER.key, CUSTOMER.home_region, "region_key"],
        aggregate("line_count"),
        aggregate("net_revenue"),
    )
    return _count_customers(
        customer_totals,
        F.col("region_key").alias("old_region_key"),
        F.coalesce(CUSTOMER.home_region, "region_key").alias("new_region_key"),
    )


def signup_cohort_revenue(star: Star) -> DataFrame:
    """Return quarterly active customer counts and revenue for each signup-year cohort."""
    group_cols = ["signup_year", "year", "quarter"]
    cohort_activity = (
        star.known(CUSTOMER, DATE)
        .totals(["customer_key", *group_cols], aggregate("net_revenue"))
        .groupBy(*group_cols)
        .agg(F.count("*").alias("active_customers"), roll_up("net_revenue"))
    )
    cohorts = (
        star.members(CUSTOMER)
        .groupBy("signup_year")
        .agg(F.count("*").alias("cohort_size"))
    )
    cohort_quarters = star.in_every_period(cohorts, ["year", "quarter"])
    active_count = or_zero("active_customers")
    return join_on(
        cohort_quarters, cohort_activity, group_cols, "left", null_safe=True
    ).select(
        *group_cols,
        "cohort_size",
        active_count.alias("active_customers"),
        (active_count / F.col("cohort_size")).alias("active_share"),
        "net_revenue",
    )


def overdue_customers(star: Star, as_of: date, min_purchase_days: int = 5) -> DataFrame:
    """Return repeat customers whose inactivity at `as_of` exceeds their longest purchase gap.

    Sales are pre-aggregated by customer and day, so the calendar bounds each window partition.
    """
    purchase_date = F.col("full_date")
    purchases = star.where("net_amount > 0").known(DATE)
    daily_totals = purchases.totals(
        [CUSTOMER.key, "full_date"], aggregate("net_revenue")
    )
    previous_date = F.lag(purchase_date).over(
        Window.partitionBy(CUSTOMER.key).orderBy(purchase_date)
    )
    overdue = (
        daily_totals.where(purchase_date < as_of)
        .withColumn("pause", F.datediff(purchase_date, previous_date))
        .groupBy(CUSTOMER.key)
        .agg(
            F.count("*").alias("purchase_days"),
            F.max(purchase_date).alias("last_purchase"),
            F.max("pause").cast("long").alias("longest_pause_days"),
            F.datediff(F.lit(as_of), F.max(purchase_date))
            .cast("long")
            .alias("silent_days"),
            roll_up("net_revenue"),
        )
        .where(F.col("purchase_days") >= min_purchase_days)
        .where("silent_days > longest_pause_days")
    )
    return star.known(CUSTOMER).attach(
        overdue, [CUSTOMER], ["segment"], aggregated=True
    )


def _link_segment_transitions(
    transitions: DataFrame, *partition_cols: str
) -> DataFrame:
    """Fill null `from_segment` values from the previous row, then aggregate identical transitions.

    Only the first version in each partition stays null. The transition with the highest key gives
    the partition's final segment, so a later pass can link partitions to each other.
    """
    window = Window.partitionBy(*partition_cols).orderBy("valid_from", "last_key")
    previous_segment = F.coalesce("from_segment", F.lag("to_segment").over(window))
    return (
        transitions.withColumn("from_segment", previous_segment)
        .groupBy(
            *dict.fromkeys(
                [*partition_cols, "valid_from", "from_segment", "to_segment"]
            )
        )
        .agg(
            F.sum("versions").alias("versions"),
            F.min("first_key").alias("first_key"),
            F.max("last_key").alias("last_key"),
        )
    )


def _count_segment_transitions(history: DataFrame) -> DataFrame:
    """Count `versions` per customer, day and segment transition, including self-transitions.

    Repeated loads can create any number of versions for one customer and day. To limit skew,
    versions are linked within surrogate key blocks first, then within each day, then across days.
    """
    transitions = history.where("segment IS NOT NULL AND valid_from < valid_to").select(
        "customer_key",
        "valid_from",
        floor_div("customer_sk", _VERSIONS_PER_BLOCK).alias("block"),
        F.lit(None).cast("string").alias("from_segment"),
        F.col("segment").alias("to_segment"),
        F.lit(1).alias("versions"),
        F.col("customer_sk").alias("first_key"),
        F.col("customer_sk").alias("last_key"),
    )
    transitions = _link_segment_transitions(
        transitions, "customer_key", "valid_from", "block"
    )
    transitions = _link_segment_transitions(transitions, "customer_key", "valid_from")
    return _link_segment_transitions(transitions, "customer_key")


def segment_migration(history: DataFrame) -> DataFrame:
    """Return yearly segment change counts and the average days spent in the previous segment.

    If a customer changes segment several times in a day, each change after the first counts 0 days.
    """
    segment_changes = _count_segment_transitions(history).where(
        "from_segment IS DISTINCT FROM to_segment"
    )
    customer_window = Window.partitionBy("customer_key").orderBy(
        "valid_from", "first_key"
    )
    return (
        segment_changes.withColumn(
            "days", F.datediff("valid_from", F.lag("valid_from").over(customer_window))
        )
        .where("from_segment IS NOT NULL")
        .groupBy(
            F.year("valid_from").cast("long").alias("year"),
            "from_segment",
            "to_segment",
        )
        .agg(
            F.sum("versions").alias("move_count"),
            F.count_distinct("customer_key").alias("customer_count"),
            (F.sum("days") / F.sum("versions")).alias("avg_days_before_move"),
        )
    )
