"""Jobs that update the SCD Type 2 customer history table.

Loads read and rewrite only the partitions of current versions. Expired versions are appended to
their year's partition, so the cost of a load does not grow with the history.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.quality.integrity import check_primary_key, raise_on_violations
from salesmart.session import materialize, run_concurrently
from salesmart.sources.warehouse import (
    HISTORY_TABLE,
    OPEN_PARTITIONS,
    REJECTED_EXTRACTS_TABLE,
    Warehouse,
)
from salesmart.transforms.history import (
    ChangeRule,
    select_history_columns,
    max_surrogate_key,
    scd2_apply,
    scd2_backfill,
    validate_extracts,
)
from salesmart.transforms.history_repair import repair_history

HISTORY_REPAIRS_TABLE = "audit_history_repairs"


def update_history(
    warehouse: Warehouse,
    customers: DataFrame,
    as_of: date,
    rule: ChangeRule = ChangeRule(),
    **marks,
) -> None:
    """Merge a customer snapshot into history, publishing expired and new versions atomically.

    The batch is materialized first, so expiry and insert see the same rows even if the source
    changes. A null or duplicate key fails the job, as it would create multiple current versions.
    """
    history = warehouse.table(HISTORY_TABLE)
    history.create_if_missing()
    batch = materialize(select_history_columns(customers), "customer-batch")
    current = history.read(OPEN_PARTITIONS)
    max_key = max_surrogate_key(history.read())
    draft, _ = run_concurrently(
        warehouse.spark,
        lambda: history.stage(scd2_apply(current, batch, as_of, rule, max_key)),
        lambda: raise_on_violations(check_primary_key(batch, "customer_key")),
    )
    draft.replace_partitions(OPEN_PARTITIONS, **marks)


def append_new_rejects(warehouse: Warehouse, rejected: DataFrame) -> None:
    """Append the rejected extract rows that are not already in the rejects table."""
    table = warehouse.table(REJECTED_EXTRACTS_TABLE)
    if table.exists():
        rejected = materialize(rejected, "rejected-extracts")
        rejected = rejected.subtract(table.read(table.layout.partitions_of(rejected)))
    table.append(rejected)
    table.compact()


def backfill_history(
    warehouse: Warehouse, extracts: DataFrame, rule: ChangeRule = ChangeRule()
) -> list[date]:
    """Apply unprocessed extracts to history, and return their dates.

    The dates are committed with the history itself, so restarts are idempotent. An extract older
    than one already applied fails the job; use the history stream for late-arriving extracts.
    """
    history = warehouse.table(HISTORY_TABLE)
    applied = [date.fromisoformat(day) for day in history.mark("extracts") or []]
    available = {row[0] for row in extracts.select("extract_date").distinct().collect()}
    pending = sorted(available.difference(applied))
    if not pending:
        return []
    if applied and pending[0] < applied[-1]:
        raise ValueError(
            f"the extract of {pending[0]} comes after that of {applied[-1]}"
        )

    is_pending = F.col("extract_date").between(pending[0], pending[-1])
    accepted, rejected = validate_extracts(extracts.where(is_pending))
    current = history.read(OPEN_PARTITIONS)
    max_key = max_surrogate_key(history.read())
    draft, _ = run_concurrently(
        warehouse.spark,
        lambda: history.stage(scd2_backfill(current, accepted, rule, max_key)),
        lambda: append_new_rejects(warehouse, rejected),
    )
    draft.replace_partitions(
        OPEN_PARTITIONS, extracts=[str(day) for day in [*applied, *pending]]
    )
    return pending


def repair_stored_history(warehouse: Warehouse) -> DataFrame:
    """Fix gaps and overlaps in history, and return the versions that changed.

    Changes are also logged to `audit_history_repairs` with their previous values. A repair can
    change revenue by historical segment, so loads never trigger one automatically.
    """
    history = warehouse.table(HISTORY_TABLE)
    repaired = materialize(repair_history(history.read()), "repaired-history")
    changed = repaired.where("valid_to != old_valid_to OR is_current != was_current")
    history_draft, audit_draft = warehouse.stage_all(
        {HISTORY_TABLE: repaired, HISTORY_REPAIRS_TABLE: changed}
    )
    # A failure between these commits may log a repair twice, but never leaves one unlogged.
    audit_draft.append()
    history_draft.replace_table()
    return audit_draft.read()
