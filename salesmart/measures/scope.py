"""Evaluation context shared by the measures of a report."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.measures.core import aggregate_cells, roll_up
from salesmart.model.star import (
    CUSTOMER,
    DATE,
    DIMENSIONS,
    Dimension,
    Filters,
    Star,
    apply_filters,
)
from salesmart.session import materialize


@dataclass(frozen=True)
class ContextMeasure:
    """A measure that depends on fact rows outside a cell's own filter context.

    `ignores` lists the attributes whose slicers it ignores, and `needs` lists those it requires
    in the summary. `spreads` marks a measure that is replicated across attribute values, which
    takes an extra read of the summary.
    """

    compute: Callable[..., DataFrame]
    ignores: Sequence[str] = ()
    needs: Sequence[str] = ()
    spreads: bool = False


@dataclass(frozen=True)
class ReportScope:
    """A report's grouping columns and slicers, plus the fact summary shared by its measures.

    Measures in `figures` may ignore some of `filters`. Slicers and security filters on `star`
    itself always apply.
    """

    star: Star
    by: Sequence[str]
    filters: Filters
    figures: Sequence[ContextMeasure]
    sums: Sequence[str]

    @cached_property
    def summary(self) -> DataFrame:
        """The `sums` aggregated at the coarsest grain that supports all measures.

        Slicers ignored by any measure are deferred, and their attributes are added to the grain.
        """
        ignored_attrs = {name for measure in self.figures for name in measure.ignores}
        required_attrs = [name for measure in self.figures for name in measure.needs]
        grain = [
            *self.by,
            *[name for name in self.filters if name in ignored_attrs],
            *required_attrs,
        ]
        star = self.sliced(ignored_attrs)
        if DATE in self.sliced().required:
            # No measure reads past the filtered dates or before the same month of the prior year.
            min_key, max_key = star.calendar.key_range(self.filters)
            star = star.between(min_key - min_key % 100 - 10_000, max_key)
        summary_df = aggregate_cells(star, list(dict.fromkeys(grain)), self.sums)
        is_reused = len(self.figures) > 1 or any(
            measure.spreads for measure in self.figures
        )
        return materialize(summary_df, "measure-summary") if is_reused else summary_df

    def by_except(self, attributes: Collection[str]) -> list[str]:
        return [name for name in self.by if name not in attributes]

    def sliced(self, ignoring: Collection[str] = ()) -> Star:
        """Return the star with all slicers applied except those on the `ignoring` attributes."""
        filters = {
            name: values
            for name, values in self.filters.items()
            if name not in ignoring
        }
        return self.star.slice(filters)

    def rows(self, ignoring: Collection[str] = ()) -> DataFrame:
        """Return the summary with all slicers applied except those on the `ignoring` attributes."""
        filter_cols = [name for name in self.summary.columns if name not in ignoring]
        return apply_filters(self.summary, self.filters, filter_cols)

    def totals(
        self,
        group_cols: Sequence[str],
        measure_names: Sequence[str],
        ignoring: Collection[str] = (),
    ) -> DataFrame:
        """Aggregate measures from the summary, or from the fact table if a column is missing."""
        if {*group_cols, *measure_names} <= set(self.summary.columns):
            return (
                self.rows(ignoring)
                .groupBy(*group_cols)
                .agg(*map(roll_up, measure_names))
            )
        return aggregate_cells(self.sliced(ignoring), group_cols, measure_names)

    def spread(self, df: DataFrame) -> DataFrame:
        """Replicate the rows of `df` across all values of the `by` attributes that it lacks."""
        for dimension in DIMENSIONS:
            if missing := dimension.among(self.by_except(df.columns)):
                values_df = self._values(dimension, missing).agg(
                    F.collect_set(F.struct(*missing))
                )
                with_values_df = df.withColumn("_values", values_df.scalar())
                df = with_values_df.select(*df.columns, F.inline("_values"))
        return df

    def _values(self, dimension: Dimension, attributes: Sequence[str]) -> DataFrame:
        """Return a customer slicer's values, or else those in the filtered dimension and fact."""
        star, name = self.sliced(), attributes[0]
        dim_df = star.members(dimension).select(*attributes)
        if dimension is CUSTOMER and name in star.filters:
            values = F.array(*map(F.lit, star.filters[name])).cast(
                f"array<{dim_df.dtypes[0][1]}>"
            )
            return star.spark.range(1).select(F.explode(values).alias(name)).dropna()
        return dim_df.union(self.rows().select(*attributes))
