"""Streaming SCD Type 2 load of customer history from extracts whose rows can arrive out of order.

A late row can add, shift or revert changes. Received rows are therefore logged, and each batch
replays the log for only its own customers on the baseline: the history snapshot taken when the
stream first started. The log and current versions are bucketed by customer, and only partitions
with outdated versions are rewritten.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesmart.operators.joins import find_unmatched, lookup_join
from salesmart.operators.ordering import assign_surrogate_keys
from salesmart.operators.relational import union_with_labels, union_all
from salesmart.plans.history import append_new_rejects
from salesmart.schemas import CUSTOMER_HISTORY
from salesmart.session import materialize, run_concurrently
from salesmart.sources.warehouse import HISTORY_TABLE, OPEN_PARTITIONS, Warehouse
from salesmart.streaming.runner import MicroBatch, start_stream
from salesmart.transforms.history import ChangeRule, replay_extracts, validate_extracts

# The stream opens at most one version per customer and day.
_VERSION_KEY_COLUMNS = ["customer_key", "valid_from"]


def _get_max_surrogate_key(history: DataFrame) -> int:
    return history.agg(F.max("customer_sk")).first()[0] or 0


def _assign_surrogate_keys(
    versions: DataFrame, existing: DataFrame, last_key: int
) -> DataFrame:
    """Reuse the surrogate keys of existing versions and number the rest after `last_key`."""
    joined = versions.join(
        existing.select("customer_sk", *_VERSION_KEY_COLUMNS),
        _VERSION_KEY_COLUMNS,
        "left",
    )
    joined = materialize(joined, "opened-versions")
    unmatched = joined.where("customer_sk IS NULL").drop("customer_sk")
    keyed = assign_surrogate_keys(
        unmatched, "customer_sk", _VERSION_KEY_COLUMNS, F.lit(last_key), "valid_from"
    )
    return joined.where("customer_sk IS NOT NULL").unionByName(keyed)


def _diff_versions(
    existing: DataFrame, desired: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the versions found only in `existing` and those found only in `desired`."""
    grouped = union_with_labels({-1: existing, 1: desired}, "side").groupBy(
        *CUSTOMER_HISTORY.names
    )
    diff = materialize(
        grouped.agg(F.sum("side").alias("side")).where("side != 0"), "changes"
    )
    return diff.where("side < 0").drop("side"), diff.where("side > 0").drop("side")


def stream_customer_history(
    warehouse: Warehouse,
    extracts: DataFrame,
    rule: ChangeRule = ChangeRule(),
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update history to match a backfill from all extract rows received so far.

    Retained versions keep their surrogate keys, and the keys of deleted versions are never reused.
    This stream must be the history table's only writer.
    """
    history = warehouse.table(HISTORY_TABLE)
    extract_log = warehouse.table("stg_customer_extracts")
    baseline = warehouse.table("stg_customer_baseline")
    if not baseline.exists():
        baseline.replace(
            history.read(), last_key=_get_max_surrogate_key(history.read())
        )
    baseline_max_key = baseline.mark("last_key")

    def compute_changes(
        customers: DataFrame, accepted: DataFrame, partitions: set[int], last_key: int
    ) -> tuple:
        """Return the outdated and new versions of `customers` in the given history partitions."""
        existing, baseline_versions = (
            lookup_join(table.read(partitions), customers, "customer_key", "left_semi")
            for table in (history, baseline)
        )
        updated_baseline, new_versions = replay_extracts(
            baseline_versions, accepted, rule
        )
        in_scope = history.layout.partition_value() >= min(partitions)
        stream_versions = existing.where(F.col("customer_sk") > baseline_max_key)
        new_versions = _assign_surrogate_keys(
            new_versions.where(in_scope), stream_versions, last_key
        )
        return _diff_versions(
            existing, union_all([updated_baseline.where(in_scope), new_versions])
        )

    def merge_batch(batch: MicroBatch) -> None:
        scope_exprs = F.min("extract_date"), F.collect_set(
            extract_log.layout.partition_value()
        )
        min_extract_date, buckets = batch.rows.agg(*scope_exprs).first()
        if min_extract_date is None or batch.is_in(history):
            return
        has_key = F.col("customer_key").isNotNull()
        if not batch.is_in(extract_log):
            extract_log.append(batch.rows.where(has_key), **batch.marks)
            extract_log.compact()
        customers = batch.rows.where(has_key).select("customer_key").distinct()
        logged_extracts = lookup_join(
            extract_log.read(buckets), customers, "customer_key", "left_semi"
        )
        accepted, rejected = validate_extracts(
            union_all([logged_extracts, batch.rows.where(~has_key)])
        )
        # Prune earlier years: a row cannot affect a version that ended before its extract date.
        years = range(min_extract_date.year, OPEN_PARTITIONS.start + 1)
        partitions = {*years, *[OPEN_PARTITIONS[bucket] for bucket in buckets]}
        last_key = max(history.mark("last_key") or 0, baseline_max_key)
        (outdated, inserts), _ = run_concurrently(
            warehouse.spark,
            lambda: compute_changes(customers, accepted, partitions, last_key),
            lambda: append_new_rejects(warehouse, rejected),
        )
        affected_partitions = history.layout.partitions_of(outdated)
        unchanged = find_unmatched(
            history.read(affected_partitions), outdated, "customer_sk"
        )
        staged = history.stage(unchanged.unionByName(inserts))
        staged.replace_partitions(
            affected_partitions,
            last_key=max(last_key, _get_max_surrogate_key(inserts)),
            **batch.marks
        )
        history.compact()

    return start_stream(warehouse, "customer_history", extracts, merge_batch, every)
