"""Repair gaps and overlaps in customer history caused by interrupted or repeated loads."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.joins import lookup_join
from salesmart.schemas import CUSTOMER_HISTORY
from salesmart.transforms.history import OPEN_END_DATE


def repair_history(history: DataFrame) -> DataFrame:
    """Return every version with a corrected end date, plus its `old_valid_to` and `was_current`.

    Start dates are assumed correct: each version ends where the customer's next one starts, and
    the last one is current. Among versions with the same start date, the highest key stays in
    effect and the others become zero-length, preserving keys that reports may reference. A version
    whose interval was already empty is reactivated only if the customer has no non-empty version.

    Only one row per customer and start date is sorted, regardless of the number of duplicates.
    """
    keys = ["customer_key", "valid_from"]
    has_duration = (F.col("valid_from") < F.col("valid_to")).alias("had_effect")
    customer_window = Window.partitionBy("customer_key")
    effective_versions = (
        history.groupBy(*keys)
        .agg(F.max(F.struct(has_duration, "customer_sk")).alias("best"))
        .withColumn("any_effect", F.max("best.had_effect").over(customer_window))
        .where("best.had_effect OR NOT any_effect")
        .select(
            *keys,
            F.col("best.customer_sk").alias("kept_sk"),
            F.lead("valid_from")
            .over(customer_window.orderBy("valid_from"))
            .alias("next_start"),
        )
    )
    is_effective = F.col("customer_sk").eqNullSafe(F.col("kept_sk"))
    end_date = F.coalesce("next_start", F.lit(OPEN_END_DATE))
    return (
        lookup_join(history, effective_versions, keys, "left")
        .withColumnsRenamed({"valid_to": "old_valid_to", "is_current": "was_current"})
        .withColumn(
            "valid_to", F.when(is_effective, end_date).otherwise(F.col("valid_from"))
        )
        .withColumn("is_current", is_effective & F.col("next_start").isNull())
        .select(*CUSTOMER_HISTORY.names, "old_valid_to", "was_current")
    )
