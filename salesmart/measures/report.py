"""Evaluate any combination of measures in a single report."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.measures.core import (
    AGGREGATES,
    COUNTS,
    aggregate_cells,
    get_base_measures,
    measure,
)
from salesmart.measures.customers import CUSTOMER_MEASURES
from salesmart.measures.periods import PERIOD_MEASURES, Slots, period_revenue
from salesmart.measures.ranks import RANK_MEASURES
from salesmart.measures.scope import ContextMeasure, ReportScope
from salesmart.model.star import DATE, DIMENSIONS, Filters, Star, check_attributes
from salesmart.operators.joins import join_on, lookup_join
from salesmart.operators.relational import union_all
from salesmart.operators.skew import fits_broadcast
from salesmart.session import materialize

MEASURES = (
    "net_revenue",
    "gross_revenue",
    "total_discount",
    "total_cost",
    "gross_margin",
    "gross_margin_pct",
    "discount_pct_of_gross",
    "order_count",
    "average_order_value",
    "net_revenue_py",
    "net_revenue_yoy_pct",
    "net_revenue_mtd",
    "net_revenue_qtd",
    "net_revenue_ytd",
    "rolling_3_month_revenue",
    "rep_revenue_rank",
    "revenue_rank_within_region",
    "pct_of_total_revenue",
    "enterprise_segment_revenue",
    "new_customers_this_year",
    "revenue_kpi_status",
)
# These can be requested like measures: a cell's fact row count and its revenue share denominator.
HELPER_MEASURES = ("line_count", "all_customer_revenue")

# These have a value even without sales, so they are ignored when filtering out empty cells.
_NON_BLANK_MEASURES = (*RANK_MEASURES, "revenue_kpi_status")


def evaluate(
    star: Star,
    measures: Sequence[str],
    by: Sequence[str] = (),
    filters: Filters | None = None,
    include_empty: bool = False,
) -> DataFrame:
    """Return one row per cell (a combination of `by` values), with a column for each measure.

    `filters` are the report's slicers, which a measure may override or remove: prior-year revenue,
    for example, ignores a year slicer. Apply filters that must always hold, such as row-level
    security, to `star` instead.

    A cell is included if any requested measure has a value for it, even if it has no sales. A
    measure that does not depend on an attribute is repeated for every value of that attribute that
    the slicers allow. Request 'line_count' to get every cell that has fact rows.
    `include_empty` adds all remaining cells, for reports grouped by the calendar and at most one
    other dimension. If `by` is empty, the result has exactly one row.

    Measures share one scan of the fact table, whose aggregate is eagerly materialized to scratch
    space if several need it. Only order counts and ranks of members not in `by` need another scan.
    """
    by, filters = list(by), dict(filters or {})
    check_attributes([*by, *filters])
    unknown = [name for name in measures if name not in (*MEASURES, *HELPER_MEASURES)]
    if unknown or not measures:
        raise ValueError(
            f"unknown measures {unknown}; choose from {', '.join(MEASURES)}"
        )

    base_measures = get_base_measures(measures)
    if set(base_measures) <= set(AGGREGATES) and not include_empty:
        cells = aggregate_cells(star.slice(filters), by, base_measures)
    else:
        cells = _compute_context_cells(star, base_measures, by, filters, include_empty)

    if by and not include_empty:
        value_cols = [
            measure(name) for name in measures if name not in _NON_BLANK_MEASURES
        ]
        value_cols = value_cols or [
            name for name in cells.columns if name not in (*by, *RANK_MEASURES)
        ]
        cells = cells.where(
            F.greatest(F.lit(False), *[F.isnotnull(value) for value in value_cols])
        )
    count_cols = [name for name in COUNTS if name in base_measures]
    return cells.fillna(0, count_cols).select(*by, *map(measure, measures))


def _compute_context_cells(
    star: Star,
    base_measures: Sequence[str],
    by: Sequence[str],
    filters: Filters,
    include_empty: bool,
) -> DataFrame:
    """Compute report cells when some measures need data beyond a cell's own fact rows."""
    ranks = [RANK_MEASURES[name] for name in base_measures if name in RANK_MEASURES]
    period_measures = [name for name in base_measures if name in PERIOD_MEASURES]
    aggregates = [
        name
        for name in AGGREGATES
        if name in base_measures or (ranks and name == "net_revenue")
    ]
    if (
        period_measures
        and aggregates == ["net_revenue"]
        and DATE.key not in [*by, *filters]
    ):
        # Treat the cell's own revenue as another period to avoid merging two results.
        aggregates, period_measures = [], [*aggregates, *period_measures]

    sources = [
        CUSTOMER_MEASURES[name] for name in base_measures if name in CUSTOMER_MEASURES
    ]
    if period_measures:
        slots = Slots.for_report(star.calendar, [*by, *filters, *star.filters])
        sources.append(
            ContextMeasure(
                lambda scope: period_revenue(scope, slots, period_measures),
                ignores=DATE.attributes,
                needs=slots.attributes,
            )
        )
    # Orders span cells, so their count is non-additive. Only it needs to rescan the fact table.
    additive_measures = [name for name in aggregates if name != "order_count"]
    if additive_measures:
        sources.append(
            ContextMeasure(lambda scope: scope.totals(by, additive_measures))
        )
    if "order_count" in aggregates:
        sources.append(ContextMeasure(lambda scope: scope.totals(by, ["order_count"])))
    if include_empty and by:
        sources.append(ContextMeasure(_build_cell_grid))

    scope = ReportScope(
        star,
        by,
        filters,
        [*sources, *ranks],
        sorted({"net_revenue", *additive_measures}),
    )
    cells = _combine_measures(scope, [source.compute(scope) for source in sources])
    return _with_ranks(scope, cells, ranks) if ranks else cells


def _with_ranks(
    scope: ReportScope, cells: DataFrame, ranks: Sequence[ContextMeasure]
) -> DataFrame:
    """Add rank columns. Ranking takes several shuffles, so non-revenue measures are joined after."""
    rank_input_cols = [*scope.by, "net_revenue"]
    has_other_measures = scope.by and len(cells.columns) > len(rank_input_cols)
    cells = materialize(cells, "measure-cells") if has_other_measures else cells
    ranked = cells.select(rank_input_cols) if has_other_measures else cells
    for rank in ranks:
        ranked = rank.compute(scope, ranked)
    if not has_other_measures:
        return ranked
    return join_on(cells, ranked.drop("net_revenue"), scope.by, null_safe=True)


def _build_cell_grid(scope: ReportScope) -> DataFrame:
    """Cross join periods with all dimension members, including those found only in the fact table."""
    star = scope.sliced()
    date_cols = DATE.among(scope.by)
    dimension_cols = scope.by_except(DATE.attributes)
    dimensions = [
        dimension for dimension in DIMENSIONS if dimension.among(dimension_cols)
    ]
    if len(dimensions) > 1:
        raise ValueError(
            "empty cells can be listed for the calendar and one other dimension only"
        )
    if not dimensions:
        return star.members(DATE).select(date_cols).distinct()
    members = (
        star.members(dimensions[0])
        .select(dimension_cols)
        .union(scope.rows().select(dimension_cols))
    )
    return star.in_every_period(members.distinct(), date_cols)


def _combine_measures(
    scope: ReportScope, measure_dfs: Sequence[DataFrame]
) -> DataFrame:
    """Merge measure results into cells. Results at the report grain determine which cells exist."""
    by = list(scope.by)
    report_grain_dfs = [df for df in measure_dfs if set(by) <= set(df.columns)]
    coarser_dfs = [df for df in measure_dfs if not set(by) <= set(df.columns)]
    cells = (
        union_all(report_grain_dfs)
        if report_grain_dfs
        else scope.rows().select(by).distinct()
    )
    if len(report_grain_dfs) > 1:
        agg_exprs = [
            F.max(name).alias(name) for name in cells.columns if name not in by
        ]
        cells = cells.groupBy(*by).agg(*agg_exprs)
    for df in coarser_dfs:
        cells = _join_coarser_grain(
            cells, df, [name for name in by if name in df.columns]
        )
    return cells


def _join_coarser_grain(
    cells: DataFrame, measure_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Join measures grouped by `join_keys`, a possibly empty subset of the report's attributes."""
    if not join_keys:
        return cells.withColumns(
            {name: measure_df.select(name).scalar() for name in measure_df.columns}
        )
    if not fits_broadcast(measure_df):
        # Spark estimates an aggregate to be as large as its input. Materialize it so that the join
        # strategy is based on its actual size.
        measure_df = materialize(measure_df, "coarser-figures")
    return lookup_join(cells, measure_df, join_keys, "left", null_safe=True)
