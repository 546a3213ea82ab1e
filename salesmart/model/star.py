"""The sales fact table and its five dimensions. Filters propagate only from dimension to fact."""

from collections import ChainMap
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesmart import schemas
from salesmart.model.calendar import Calendar
from salesmart.operators.joins import join_on, lookup_join
from salesmart.operators.skew import (
    HotKeys,
    fits_broadcast,
    group_with_distinct_count,
    estimate_sort_partitions,
)

# Slicers: the allowed values of each attribute. Matching is exact, and null never matches.
Filters = Mapping[str, Collection]


@dataclass(frozen=True)
class Dimension:
    """A dimension table and its attributes. The first attribute is the join key to the fact."""

    table: str
    attributes: tuple[str, ...]
    home_region: str | None = None

    @classmethod
    def of(
        cls, table: str, schema: StructType, home_region: str | None = None
    ) -> "Dimension":
        """Build from `schema`; `home_region` renames `region_key` so it differs from the fact's."""
        aliases = {"region_key": home_region} if home_region else {}
        return cls(
            table, tuple(aliases.get(name, name) for name in schema.names), home_region
        )

    @property
    def key(self) -> str:
        return self.attributes[0]

    def among(self, attributes: Iterable[str]) -> list[str]:
        """Return the subset of `attributes` that belongs to this dimension."""
        return [name for name in attributes if name in self.attributes]


DATE = Dimension.of("dim_date", schemas.DIM_DATE)
CUSTOMER = Dimension.of("dim_customer", schemas.DIM_CUSTOMER, "customer_region_key")
PRODUCT = Dimension.of("dim_product", schemas.DIM_PRODUCT)
SALES_REP = Dimension.of("dim_sales_rep", schemas.DIM_SALES_REP, "rep_region_key")
REGION = Dimension.of("dim_region", schemas.DIM_REGION)
DIMENSIONS = (CUSTOMER, DATE, PRODUCT, SALES_REP, REGION)


def check_attributes(attributes: Iterable[str]) -> None:
    """Raise `ValueError` if any name is not a dimension attribute."""
    unknown = set(attributes).difference(
        *[dimension.attributes for dimension in DIMENSIONS]
    )
    if unknown:
        raise ValueError(f"not attributes of any dimension: {sorted(unknown)}")


def apply_filters(
    df: DataFrame, filters: Filters, attributes: Iterable[str]
) -> DataFrame:
    """Filter `df` using only the `filters` defined on `attributes`."""
    for name in attributes:
        if name in filters:
            df = df.where(F.col(name).isin(list(filters[name])))
    return df


@dataclass(frozen=True)
class Star:
    """An immutable view of the star schema that joins only the dimensions a query needs.

    A fact row with no match in a dimension gets nulls for its attributes. The row is dropped only
    if that dimension is required via `known` or has a slicer on a non-key attribute.
    """

    tables: Mapping[str, DataFrame]
    calendar: Calendar = Calendar()
    filters: Filters = field(default_factory=dict)
    required: frozenset[Dimension] = frozenset()
    # Cache of hot keys per fact scan, shared by all views derived from the same star.
    _samples: list = field(default_factory=list, compare=False, repr=False)
    _sampling: Lock = field(default_factory=Lock, compare=False, repr=False)

    @property
    def spark(self) -> SparkSession:
        return self.tables["fact_sales"].sparkSession

    def with_tables(self, **tables: DataFrame) -> "Star":
        """Return a copy of this view with the named tables replaced."""
        return replace(self, tables=ChainMap(tables, self.tables))

    def known(self, *dimensions: Dimension) -> "Star":
        """Keep only the fact rows that have a match in each of `dimensions`."""
        return replace(self, required=self.required.union(dimensions))

    def slice(self, filters: Filters) -> "Star":
        """Keep only the fact rows that match both `filters` and the existing slicers."""
        check_attributes(filters)
        merged = dict(self.filters)
        for name, values in filters.items():
            if isinstance(values, str):
                raise TypeError(f"the slicer on {name} must be a collection of values")
            merged[name] = [
                value for value in values if value in merged.get(name, values)
            ]
        filtered_dims = [
            dim for dim in DIMENSIONS if set(dim.among(filters)) - {dim.key}
        ]
        return replace(self, filters=merged).known(*filtered_dims)

    def between(self, min_key: int, max_key: int) -> "Star":
        """Filter the fact table to an inclusive range of date keys, with partition pruning."""
        fact_df = self.tables["fact_sales"].where(
            f"date_key BETWEEN {min_key} AND {max_key}"
        )
        if "month_key" in fact_df.columns:
            fact_df = fact_df.where(
                f"month_key BETWEEN {min_key // 100} AND {max_key // 100}"
            )
        return self.with_tables(fact_sales=fact_df)

    def where(self, condition: Column | str) -> "Star":
        """Filter the fact table by a condition on its own columns."""
        return self.with_tables(fact_sales=self.tables["fact_sales"].where(condition))

    def members(self, dimension: Dimension) -> DataFrame:
        """Return the rows of a dimension with its slicers applied."""
        df = (
            self.calendar.days(self.spark)
            if dimension is DATE
            else self.tables[dimension.table]
        )
        if dimension.home_region:
            df = df.withColumnRenamed("region_key", dimension.home_region)
        return apply_filters(df, self.filters, dimension.attributes)

    def lines(self, *attributes: str) -> DataFrame:
        """Return the filtered fact rows with the named dimension attributes appended."""
        check_attributes(attributes)
        return self.attach(self._scan(), DIMENSIONS, attributes)

    def hot_orders(self) -> HotKeys:
        """Return the hot keys for `order_id`: orders with too many lines for one task."""
        return self._hot_keys("order_id")

    def look_up(
        self, df: DataFrame, lookup_df: DataFrame, join_key: str, how: str
    ) -> DataFrame:
        """Run `lookup_join` on this star's fact rows or aggregates, reusing cached hot keys."""
        needs_shuffle = not (df.isStreaming or fits_broadcast(lookup_df))
        hot_keys = self._hot_keys(join_key) if needs_shuffle else HotKeys.none()
        return lookup_join(df, lookup_df, join_key, how, hot=hot_keys)

    def order_totals(
        self, df: DataFrame, group_cols: Sequence[str], *aggs: Column
    ) -> DataFrame:
        """Aggregate fact rows of this star by `group_cols`, appending a distinct `order_count`."""
        hot_keys = self.hot_orders()
        num_partitions = estimate_sort_partitions(self._scan())
        grouped, order_count = group_with_distinct_count(
            df, group_cols, "order_id", hot_keys, num_partitions
        )
        return grouped.agg(*aggs, order_count.alias("order_count"))

    def totals(
        self, group_cols: Sequence[str], *aggs: Column, orders: bool = False
    ) -> DataFrame:
        """Aggregate fact rows by dimension attributes; `orders` adds an exact `order_count`.

        Dimensions whose key is in `group_cols` are joined after aggregation, not to each fact row.
        """
        check_attributes(group_cols)
        post_agg_dims = [dim for dim in DIMENSIONS if dim.key in group_cols]
        pre_agg_dims = [dim for dim in DIMENSIONS if dim.key not in group_cols]
        keys = [dim.key for dim in post_agg_dims] + [
            name for dim in pre_agg_dims for name in dim.among(group_cols)
        ]
        fact_df = self.attach(self._scan(), pre_agg_dims, group_cols)
        if orders:
            agg_df = self.order_totals(fact_df, keys, *aggs)
        else:
            agg_df = fact_df.groupBy(*keys).agg(*aggs)
        enriched_df = self.attach(agg_df, post_agg_dims, group_cols, aggregated=True)
        return enriched_df.select(*group_cols, *agg_df.columns[len(keys) :])

    def in_every_period(self, df: DataFrame, period_cols: Sequence[str]) -> DataFrame:
        """Replicate each row for every combination of the calendar attributes in `period_cols`."""
        if not period_cols:
            return df
        periods = self.members(DATE).agg(F.collect_set(F.struct(*period_cols))).scalar()
        return df.withColumn("_periods", periods).select(
            *df.columns, F.inline("_periods")
        )

    def attach(
        self,
        df: DataFrame,
        dimensions: Sequence[Dimension],
        attributes: Sequence[str],
        aggregated: bool = False,
    ) -> DataFrame:
        """Join `dimensions` to `df` on their keys, applying their filters and adding `attributes`.

        Set `aggregated` to skip hot key detection when `df` is already aggregated by those keys.
        """
        df = apply_filters(df, self.filters, [dim.key for dim in dimensions])
        # The customer join causes the shuffle, so run joins that filter rows before it and joins
        # that only add columns after it.
        priority = {dim: 0 if dim.among(self.filters) else 2 for dim in dimensions} | {
            CUSTOMER: 1
        }
        for dim in sorted(dimensions, key=priority.get):
            attribute_cols = [name for name in dim.among(attributes) if name != dim.key]
            if not attribute_cols and dim not in self.required:
                continue
            dim_df = self.members(dim).select(dim.key, *attribute_cols)
            how = (
                "left"
                if dim not in self.required
                else "inner" if attribute_cols else "left_semi"
            )
            if dim is DATE:
                # Safe to broadcast: the date dimension does not grow with sales volume.
                dim_df = F.broadcast(dim_df)
            if aggregated or dim is DATE:
                df = join_on(df, dim_df, [dim.key], how)
            else:
                df = self.look_up(df, dim_df, dim.key, how)
        return df

    def _hot_keys(self, key_col: str) -> HotKeys:
        """Find and cache hot keys. One sample also covers `order_id` and all shuffled join keys."""
        fact_df = self._scan()
        with self._sampling:
            for cached_scan, hot_keys in self._samples:
                if key_col in hot_keys and cached_scan.sameSemantics(fact_df):
                    return hot_keys[key_col]
            dims = [dim for dim in DIMENSIONS if dim.table in self.tables]
            shuffle_keys = [
                dim.key for dim in dims if not fits_broadcast(self.tables[dim.table])
            ]
            keys = [
                name
                for name in fact_df.columns
                if name in (key_col, "order_id", *shuffle_keys)
            ]
            hot_keys = dict(
                zip(keys, HotKeys.find_each(fact_df, [[name] for name in keys]))
            )
            self._samples.append((fact_df, hot_keys))
        return hot_keys[key_col]

    def _scan(self) -> DataFrame:
        """Return the fact table, with date slicers as key ranges for partition and file pruning."""
        star = self
        if DATE in self.required:
            star = self.between(*self.calendar.key_range(self.filters))
        return star.tables["fact_sales"].drop("month_key")
