"""SCD Type 2 customer history: close and open versions as customer attributes change.

A version is valid from `valid_from` (inclusive) to `valid_to` (exclusive).
"""

import operator
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.money import or_zero
from salesmart.operators.joins import lookup_join
from salesmart.operators.ordering import assign_surrogate_keys
from salesmart.schemas import CUSTOMER_ATTRIBUTE_COLUMNS, CUSTOMER_HISTORY
from salesmart.session import materialize

OPEN_END_DATE = date(9999, 12, 31)


@dataclass(frozen=True)
class ChangeRule:
    """Change detection rule. Changes to or from null are ignored unless `null_safe` is set."""

    tracked: tuple[str, ...] = ("segment", "region_key")
    null_safe: bool = False

    def differs(self, old: Column, new: Column) -> Column:
        """Return whether two structs differ in a tracked attribute; false if either is null."""
        conditions = [
            (
                ~old[name].eqNullSafe(new[name])
                if self.null_safe
                else old[name] != new[name]
            )
            for name in self.tracked
        ]
        return (
            old.isNotNull()
            & new.isNotNull()
            & reduce(operator.or_, conditions).eqNullSafe(True)
        )


def _customer_details_struct() -> Column:
    return F.struct(*CUSTOMER_ATTRIBUTE_COLUMNS)


def _join_incoming_batch(history: DataFrame, batch: DataFrame) -> DataFrame:
    incoming = batch.select(
        "customer_key", _customer_details_struct().alias("incoming")
    )
    return lookup_join(history, incoming, "customer_key", "left")


def _close_versions(history: DataFrame, end_date: Column) -> DataFrame:
    """Close each version on `end_date`, leaving it unchanged where `end_date` is null."""
    return history.withColumns(
        {
            "valid_to": F.coalesce(end_date, "valid_to"),
            "is_current": F.col("is_current") & end_date.isNull(),
        }
    ).select(CUSTOMER_HISTORY.names)


def max_surrogate_key(history: DataFrame) -> Column:
    """Return the maximum `customer_sk`, or 0 if there is none, as a scalar subquery."""
    return history.agg(or_zero(F.max("customer_sk"))).scalar()


def _assign_surrogate_keys(
    new_versions: DataFrame, history: DataFrame, last_key: Column | None
) -> DataFrame:
    """Assign keys in `valid_from` order, after `last_key` or else the maximum key in `history`."""
    offset = max_surrogate_key(history) if last_key is None else last_key
    new_versions = materialize(new_versions, "opened-versions")
    return assign_surrogate_keys(
        new_versions, "customer_sk", ["customer_key"], offset, "valid_from"
    )


def select_history_columns(customers: DataFrame) -> DataFrame:
    """Select the customer columns stored in the history table."""
    return customers.select("customer_key", *CUSTOMER_ATTRIBUTE_COLUMNS)


def scd2_expire(
    history: DataFrame, batch: DataFrame, as_of: date, rule: ChangeRule = ChangeRule()
) -> DataFrame:
    """Close, on `as_of`, each current version that differs from its customer's batch row."""
    is_outdated = F.col("is_current") & rule.differs(
        _customer_details_struct(), F.col("incoming")
    )
    return _close_versions(
        _join_incoming_batch(history, batch), F.when(is_outdated, F.lit(as_of))
    )


def scd2_new_versions(expired: DataFrame, batch: DataFrame, as_of: date) -> DataFrame:
    """Open a version, without a surrogate key, for each batch customer with no current version."""
    current_keys = expired.where("is_current").select("customer_key").distinct()
    unmatched = select_history_columns(batch).join(
        current_keys, "customer_key", "left_anti"
    )
    return unmatched.withColumns(
        {
            "valid_from": F.lit(as_of),
            "valid_to": F.lit(OPEN_END_DATE),
            "is_current": F.lit(True),
        }
    )


def scd2_apply(
    history: DataFrame,
    batch: DataFrame,
    as_of: date,
    rule: ChangeRule = ChangeRule(),
    last_key: Column | None = None,
) -> DataFrame:
    """Merge a batch with one row per customer into history. The operation is idempotent.

    Closed versions never change, so they can be omitted if `last_key` gives the maximum key in use.
    """
    expired = scd2_expire(history, batch, as_of, rule)
    new_versions = scd2_new_versions(expired, batch, as_of)
    return expired.unionByName(_assign_surrogate_keys(new_versions, history, last_key))


def detect_changes(
    history: DataFrame, batch: DataFrame, rule: ChangeRule = ChangeRule()
) -> DataFrame:
    """Preview `scd2_apply` by classifying customers as absent, new, changed, ignored or unchanged.

    'ignored' means that the batch differs in a way that opens no version, such as a new name.
    """
    any_change_rule = ChangeRule(tuple(CUSTOMER_ATTRIBUTE_COLUMNS), null_safe=True)
    old = _customer_details_struct()
    new = F.col("incoming")
    compared = (
        _join_incoming_batch(history.where("is_current"), batch)
        .groupBy("customer_key")
        .agg(
            F.count("*").alias("current_versions"),
            F.count_if(rule.differs(old, new)).alias("versions_to_close"),
            F.bool_or(any_change_rule.differs(old, new)).alias("differs"),
        )
    )
    batch_keys = batch.select("customer_key", F.lit(True).alias("in_batch"))
    change_kind = (
        F.when(F.col("in_batch").isNull(), "absent")
        .when(F.col("current_versions").isNull(), "new")
        .when(F.col("versions_to_close") > 0, "changed")
        .when(F.col("differs"), "ignored")
        .otherwise("unchanged")
    )
    return compared.join(batch_keys, "customer_key", "full").select(
        "customer_key",
        change_kind.alias("change_kind"),
        or_zero("current_versions").alias("current_versions"),
        or_zero("versions_to_close").alias("versions_to_close"),
    )


def validate_extracts(extracts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split dated extracts into valid rows and rejected rows with a `reason`.

    Identical rows are deduplicated. A row is rejected if it has no key, or if its extract has
    conflicting values for the same customer, since there is no way to tell which is correct.
    """
    keys = ["customer_key", "extract_date"]
    df = extracts.select("customer_key", *CUSTOMER_ATTRIBUTE_COLUMNS, "extract_date")
    has_key = F.col("customer_key").isNotNull()
    attribute_bounds = (
        df.where(has_key)
        .groupBy(*keys)
        .agg(
            F.min(_customer_details_struct()).alias("least"),
            F.max(_customer_details_struct()).alias("greatest"),
        )
    )
    is_consistent = F.col("least") == F.col("greatest")
    conflicting = lookup_join(
        df, attribute_bounds.where(~is_consistent).select(keys), keys, "left_semi"
    )
    reason = F.when(has_key, "conflicting_rows").otherwise("missing_customer_key")
    rejected = (
        conflicting.unionByName(df.where(~has_key))
        .distinct()
        .withColumn("reason", reason)
    )
    return (
        attribute_bounds.where(is_consistent).select(
            "customer_key", "least.*", "extract_date"
        ),
        rejected,
    )


def replay_extracts(
    history: DataFrame, extracts: DataFrame, rule: ChangeRule = ChangeRule()
) -> tuple[DataFrame, DataFrame]:
    """Apply validated extracts in date order and return the existing and the unkeyed new versions.

    Equivalent to one `scd2_apply` per date, but takes a single pass regardless of the number of
    dates. Each customer's extracts, at most one per day, are processed as an array in a single row.
    """
    extract_struct = F.struct("extract_date", *CUSTOMER_ATTRIBUTE_COLUMNS)
    sorted_extracts = F.sort_array(F.collect_list(extract_struct)).alias("extracts")
    backlog = materialize(
        extracts.groupBy("customer_key").agg(sorted_extracts), "extract-backlog"
    )

    changed_extracts = F.filter(
        "extracts", lambda extract: rule.differs(_customer_details_struct(), extract)
    )
    with_end_dates = lookup_join(history, backlog, "customer_key", "left").withColumn(
        "closed_on",
        F.when(F.col("is_current"), F.get(changed_extracts, 0)["extract_date"]),
    )

    # A customer's new versions can start only once all their current versions are closed.
    expiry_by_customer = (
        with_end_dates.where("is_current")
        .groupBy("customer_key")
        .agg(
            F.max("closed_on").alias("free_from"),
            F.bool_and(F.col("closed_on").isNotNull()).alias("is_freed"),
        )
    )
    eligible_extracts = F.filter(
        "extracts",
        lambda extract: F.coalesce(
            extract["extract_date"] >= F.col("free_from"), F.lit(True)
        ),
    )
    changes = (
        backlog.join(expiry_by_customer, "customer_key", "left")
        .where(F.coalesce("is_freed", F.lit(True)))
        .select(
            "customer_key",
            _filter_changed_extracts(eligible_extracts, rule).alias("changes"),
        )
    )
    return _close_versions(
        with_end_dates, F.col("closed_on")
    ), _explode_changes_to_versions(changes)


def _filter_changed_extracts(extracts: Column, rule: ChangeRule) -> Column:
    """Keep the first extract and each later one that differs from the last one kept."""

    def append_if_changed(acc: Column, extract: Column) -> Column:
        has_changed = rule.differs(F.element_at(acc, -1), extract)
        return F.when(has_changed, F.concat(acc, F.array(extract))).otherwise(acc)

    return F.aggregate(extracts, F.array(F.get(extracts, 0)), append_if_changed)


def _explode_changes_to_versions(changes: DataFrame) -> DataFrame:
    next_change_date = F.get("changes", F.col("position") + 1)["extract_date"]
    return changes.select(
        "*", F.posexplode("changes").alias("position", "change")
    ).select(
        "customer_key",
        *[f"change.{name}" for name in CUSTOMER_ATTRIBUTE_COLUMNS],
        F.col("change.extract_date").alias("valid_from"),
        F.coalesce(next_change_date, F.lit(OPEN_END_DATE)).alias("valid_to"),
        next_change_date.isNull().alias("is_current"),
    )


def scd2_backfill(
    history: DataFrame,
    extracts: DataFrame,
    rule: ChangeRule = ChangeRule(),
    last_key: Column | None = None,
) -> DataFrame:
    """Backfill history from validated extracts, assigning new surrogate keys in date order."""
    existing, new_versions = replay_extracts(history, extracts, rule)
    return existing.unionByName(_assign_surrogate_keys(new_versions, history, last_key))
