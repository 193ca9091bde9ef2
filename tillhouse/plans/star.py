"""Query the star schema by attribute name, resolving dimension joins automatically.

Dimensions are inner-joined, so a query excludes facts that have no match in a dimension it uses.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import dates, money
from tillhouse.operators.joins import (
    fits_broadcast,
    chain_lookup_joins,
    ensure_size_estimate,
    prefilter_by_keys,
)
from tillhouse.schemas import (
    CUSTOMER,
    DATE,
    DIMENSIONS,
    FACT_SCHEMA,
    FACT_TABLE,
    ORDER_LINE_KEY,
    PRODUCT,
    Dimension,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.tables import read_table
from tillhouse.storage.scratch import Materializer, materialize
from tillhouse.warehouse.store import SALE_YEAR, Warehouse

_DERIVED_COLUMNS: dict[str, Callable[[], Column]] = {
    "day_type": lambda: dates.day_type("day_name"),
    "half_no": lambda: F.expr("IF(month_no <= 6, 1, 2)"),
    "marital_label": lambda: F.expr("IF(marital_status = 1, 'Married', 'Single')"),
}

# The store dimension also has a city_category column, but it is never populated.
_DIMENSION_BY_COLUMN = {
    name: dim for dim in DIMENSIONS for name in dim.schema if name not in FACT_SCHEMA
} | {
    "city_category": CUSTOMER,
    "marital_label": CUSTOMER,
    "day_type": DATE,
    "half_no": DATE,
}

_FACT_AS_TOTALS = (
    "revenue AS total_revenue",
    "quantity AS total_quantity",
    "1L AS fact_count",
)


@dataclass(frozen=True)
class Star:
    """Query interface over a fact table and its lazily read dimensions.

    Dimensions are read on demand, after the fact files are listed. Loads commit dimensions before
    facts, so a query running concurrently with a load finds the dimension rows for every fact.
    """

    facts: DataFrame
    members: Callable[[Dimension], DataFrame]
    restricted: frozenset[Dimension] = frozenset()
    summaries: tuple[DataFrame, ...] = ()

    @classmethod
    def open(cls, spark: SparkSession, source: str | Star) -> Star:
        """Open a warehouse or a directory of plain Parquet tables. An existing instance is returned unchanged."""
        if isinstance(source, Star):
            return source
        if Warehouse.exists(spark, source):
            return cls.of(Warehouse(spark, source))
        return cls(
            read_table(spark, source, FACT_TABLE),
            lambda dim: read_table(spark, source, dim.table),
        )

    @classmethod
    def of(cls, warehouse: Warehouse) -> Star:
        return cls(warehouse.facts.read(), warehouse.members)

    def with_facts(self, facts_df: DataFrame) -> Star:
        return replace(self, facts=facts_df, summaries=())

    def summarized(self, grains: Sequence[Sequence[str]]) -> Star:
        """Materialize :meth:`totals` at each grain so that compatible aggregations can skip the fact table scan."""
        write_tasks = (
            lambda grain=grain: materialize(self.totals(*grain)) for grain in grains
        )
        return replace(
            self,
            summaries=tuple(run_concurrently(self.facts.sparkSession, *write_tasks)),
        )

    def restricted_to(self, dimension: Dimension, dim_df: DataFrame) -> Star:
        """Restrict queries to facts matching ``dim_df``, whether or not they use the dimension's attributes."""
        return replace(
            self,
            members=lambda dim: dim_df if dim is dimension else self.members(dim),
            restricted=self.restricted | {dimension},
        )

    def in_year(self, year: int | None) -> Star:
        """Filter to facts in the given year; ``None`` applies no filter."""
        if year is None:
            return self
        return self._on_days(f"year_no = {year:d}", f"{SALE_YEAR} = {year:d}")

    def since(self, start_date: date) -> Star:
        """Filter to facts on or after ``start_date``."""
        return self._on_days(
            f"full_date >= DATE '{start_date}'", f"{SALE_YEAR} >= {start_date.year}"
        )

    def before(self, end_date: date) -> Star:
        """Filter to facts strictly before ``end_date``."""
        return self._on_days(
            f"full_date < DATE '{end_date}'", f"{SALE_YEAR} <= {end_date.year}"
        )

    def _on_days(self, date_filter: str, partition_filter: str) -> Star:
        facts_df = (
            self.facts.filter(partition_filter)
            if SALE_YEAR in self.facts.columns
            else self.facts
        )
        return replace(self, facts=facts_df).restricted_to(
            DATE, self.members(DATE).filter(date_filter)
        )

    def lines_of_orders(
        self, orders_df: DataFrame, materializer: Materializer
    ) -> DataFrame:
        """Return ``order_id`` and ``product_id`` for the given orders' facts.

        Facts are prefiltered before the join. The prefilter is approximate, so other orders may be included.
        """
        facts_df = prefilter_by_keys(
            self.facts.select("order_id", PRODUCT.key), orders_df
        )
        return self.with_facts(ensure_size_estimate(facts_df, materializer)).joined(
            *ORDER_LINE_KEY
        )

    def joined(self, *columns: str) -> DataFrame:
        """Return one row per fact with the requested fact columns and dimension attributes."""
        joins = self._attributes(columns)
        return _join_dimensions(
            self.facts.select(*_get_required_fact_columns(self.facts, columns, joins)),
            joins,
        ).select(*columns)

    def totals(self, *group_cols: str) -> DataFrame:
        """Aggregate ``total_revenue``, ``total_quantity`` and ``fact_count`` by ``group_cols``.

        If the last dimension is too large to broadcast, facts are pre-aggregated by its join key
        before the join. This reduces shuffle size and removes skew from hot keys. Grouping by
        ``order_id`` gets neither benefit, so it uses a salted join instead.
        """
        source_df = next(
            (
                summary_df
                for summary_df in self.summaries
                if self._can_sum(summary_df, group_cols)
            ),
            None,
        )
        if source_df is None:
            joins = self._attributes(group_cols)
            source_df = self.facts.selectExpr(
                *_FACT_AS_TOTALS,
                *_get_required_fact_columns(self.facts, group_cols, joins),
            )
        else:
            joins = self._attributes(
                [name for name in group_cols if name not in source_df.columns]
            )
        if not joins or "order_id" in group_cols or fits_broadcast(joins[-1][1]):
            return _summed(_join_dimensions(source_df, joins), group_cols)
        *preceding_joins, (dimension, dim_df) = joins
        other_cols = [name for name in group_cols if name not in dim_df.columns]
        return _summed(
            _summed(
                _join_dimensions(source_df, preceding_joins),
                [dimension.key, *other_cols],
            ).join(dim_df, dimension.key),
            group_cols,
        )

    def revenue(self, *group_cols: str) -> DataFrame:
        """Aggregate ``total_revenue`` by ``group_cols``."""
        return self.totals(*group_cols).drop("total_quantity", "fact_count")

    def _can_sum(self, summary_df: DataFrame, group_cols: Sequence[str]) -> bool:
        """Return whether a summary has the grouping columns or their join keys and covers all required facts.

        A summary excludes facts unmatched in the dimensions it was joined to, so the query must use those dimensions too.
        """
        summary_cols = set(summary_df.columns)
        required_cols = {
            _DIMENSION_BY_COLUMN[name].key if name in _DIMENSION_BY_COLUMN else name
            for name in group_cols
            if name not in summary_cols
        }
        return required_cols | {
            dim.key for dim in self.restricted
        } <= summary_cols and _get_required_dimensions(
            summary_df.columns
        ) <= _get_required_dimensions(
            group_cols
        )

    def _attributes(self, columns: Sequence[str]) -> list[tuple[Dimension, DataFrame]]:
        """Return the dimensions to join, each projected to its key and its attributes in ``columns``."""
        joins = []
        for dimension in DIMENSIONS:
            attribute_cols = [
                name for name in columns if _DIMENSION_BY_COLUMN.get(name) is dimension
            ]
            if attribute_cols or dimension in self.restricted:
                dim_df = self.members(dimension)
                if derived_cols := {
                    name: _DERIVED_COLUMNS[name]()
                    for name in attribute_cols
                    if name in _DERIVED_COLUMNS
                }:
                    dim_df = dim_df.withColumns(derived_cols)
                joins.append(
                    (dimension, dim_df.selectExpr(dimension.key, *attribute_cols))
                )
        return joins


def _get_required_dimensions(columns: Sequence[str]) -> set[Dimension]:
    return {
        _DIMENSION_BY_COLUMN[name] for name in columns if name in _DIMENSION_BY_COLUMN
    }


def _get_required_fact_columns(
    facts_df: DataFrame,
    requested_cols: Sequence[str],
    joins: Sequence[tuple[Dimension, DataFrame]],
) -> list[str]:
    """Return the requested fact columns and join keys. Pruning to these keeps a salted join from reading extra columns."""
    return list(
        dict.fromkeys(
            [
                *(name for name in requested_cols if name in facts_df.columns),
                *(dim.key for dim, _ in joins),
            ]
        )
    )


def _join_dimensions(
    df: DataFrame, joins: Sequence[tuple[Dimension, DataFrame]]
) -> DataFrame:
    return chain_lookup_joins(
        df, [(dim_df, dimension.key) for dimension, dim_df in joins]
    )


def _summed(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    sum_exprs = (
        F.expr(f"sum({name}) AS {name}") for name in ("total_quantity", "fact_count")
    )
    return df.groupBy(*group_cols).agg(
        money.total("total_revenue").alias("total_revenue"), *sum_exprs
    )
