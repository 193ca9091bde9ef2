"""Maintenance jobs that deduplicate the fact table, refresh its aggregates, and export it for external tools."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import dates, money
from tillhouse.operators.joins import lookup_join
from tillhouse.plans import cleansing
from tillhouse.plans.star import Star
from tillhouse.schemas import (
    FACT_SCHEMA,
    ORDER_LINE_KEY,
    STAR_TABLES,
    TOTAL_TYPE,
    to_ddl,
)
from tillhouse.storage.folders import Folder, OwnedFolder
from tillhouse.storage.scratch import Scratch, materialize, resolve_output_folder
from tillhouse.storage.tables import SnapshotTable

STORE_QUARTER_SCHEMA = {"store_id": "bigint", "year_no": "int", "quarter_no": "int"}

_STAR_TYPES = {
    name: data_type
    for schema in STAR_TABLES.values()
    for name, data_type in schema.items()
}
_DETAIL_COLUMNS = (
    *("sales_id", "order_id", "full_date", "year_no", "month_no"),
    *("customer_id", "gender", "age_band", "occupation", "city_category"),
    *(
        "product_id",
        "product_category",
        "supplier_name",
        "store_name",
        "quantity",
        "revenue",
    ),
)
SALES_DETAIL_SCHEMA = {name: _STAR_TYPES[name] for name in _DETAIL_COLUMNS}

_EXPORT_MARKER = "_tillhouse_export"


def find_duplicate_facts(facts: DataFrame) -> DataFrame:
    """Return facts that duplicate an earlier fact's order and product, with the earliest ID as ``kept_sales_id``."""
    dedup_keys = ["order_id", "product_key"]
    key_counts = facts.groupBy(*dedup_keys).agg(
        F.expr("min(sales_id) AS kept_sales_id"), F.expr("count(*) AS copies")
    )
    duplicate_groups = materialize(key_counts.filter("copies > 1").drop("copies"))
    duplicates = lookup_join(facts, duplicate_groups, dedup_keys).filter(
        "sales_id <> kept_sales_id"
    )
    return duplicates.select(
        "sales_id", "kept_sales_id", *dedup_keys, "quantity", "revenue"
    )


def remove_double_loaded_facts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate a fact table by order line and return the removed facts.

    The fact with the lowest ``sales_id`` is kept. The deduplicated table is written to ``<output>/fact_sales``
    and the removed facts to ``<output>/removed_facts``; the source table is not modified.
    """
    facts = Star.open(spark, data_dir).facts
    folder = resolve_output_folder(spark, output, "repair")
    duplicates = find_duplicate_facts(facts)
    removed_table = SnapshotTable(folder / "removed_facts", dict(duplicates.dtypes))
    removed_table.replace(duplicates)
    SnapshotTable(folder / "fact_sales", FACT_SCHEMA).replace(
        facts.join(removed_table.read(), "sales_id", "left_anti")
    )
    return removed_table.read()


class StoreTotals:
    """Persisted revenue and quantity totals per store and quarter, covering facts and sales not yet loaded.

    The two parts are stored separately. Facts are aggregated incrementally, once each. A sale from the feed is
    *pending* until it appears in the fact table, after which the fact's values are used instead. Each step fully
    overwrites one table, so rerunning a refresh or resuming it after a failure never double-counts.
    """

    def __init__(self, folder: Folder):
        totals_schema = {
            **STORE_QUARTER_SCHEMA,
            "total_revenue": TOTAL_TYPE,
            "total_quantity": "bigint",
        }
        watermark_schema = {
            "last_sales_id": "bigint",
            "facts": "bigint",
            "revenue": TOTAL_TYPE,
        }
        self.totals = SnapshotTable(folder / "totals", totals_schema)
        self._of_facts = SnapshotTable(
            folder / "fact_totals", totals_schema | watermark_schema
        )
        self._pending = SnapshotTable(
            folder / "pending_sales",
            dict.fromkeys(ORDER_LINE_KEY, "string") | totals_schema,
        )

    def refresh(
        self,
        history: Star,
        feed: DataFrame,
        products: DataFrame,
        date_formats: Sequence[str],
    ) -> None:
        self._add_new_facts(history)
        pending = self._pending.read()
        order_ids = (
            cleansing.fill_null_strings(feed)
            .select("order_id")
            .union(pending.select("order_id"))
        )
        with Scratch(feed.sparkSession) as scratch:
            loaded_keys = history.lines_of_orders(order_ids, scratch.keep)
            new_sales = cleansing.build_sales(
                feed,
                products,
                TOTAL_TYPE,
                loaded_keys.union(pending.select(*ORDER_LINE_KEY)),
                date_formats,
            )
            measures = {
                "total_revenue": F.col("revenue"),
                "total_quantity": F.col("quantity"),
            }
            new_sales = new_sales.withColumns(
                dates.calendar_attributes("sale_date") | measures
            ).select(*pending.columns)
            self._pending.replace(
                pending.join(loaded_keys, ORDER_LINE_KEY, "left_anti").union(new_sales)
            )
        self.totals.replace(self._summed(self._of_facts.read(), self._pending.read()))

    def _add_new_facts(self, history: Star) -> None:
        """Add facts above the high watermark, or fully recompute if the count or revenue of earlier facts changed."""
        stored_totals = self._of_facts.read()
        watermark = stored_totals.first()
        is_processed = (
            F.lit(False)
            if watermark is None
            else F.col("sales_id") <= watermark.last_sales_id
        )
        processed_stats = F.count_if(is_processed), F.sum(
            F.when(is_processed, F.col("revenue"))
        )
        *processed_stats, max_sales_id, fact_count, revenue = history.facts.agg(
            *processed_stats, F.max("sales_id"), F.count("*"), F.sum("revenue")
        ).first()
        if watermark is not None and processed_stats == [
            watermark.facts,
            watermark.revenue,
        ]:
            totals = self._summed(
                stored_totals,
                history.with_facts(history.facts.filter(~is_processed)).totals(
                    *STORE_QUARTER_SCHEMA
                ),
            )
        else:
            totals = history.totals(*STORE_QUARTER_SCHEMA)
        watermark_columns = {
            "last_sales_id": F.lit(max_sales_id),
            "facts": F.lit(fact_count),
            "revenue": F.lit(revenue),
        }
        self._of_facts.replace(totals.withColumns(watermark_columns))

    def _summed(self, left: DataFrame, right: DataFrame) -> DataFrame:
        combined = left.select(*self.totals.schema).union(
            right.select(*self.totals.schema)
        )
        agg_exprs = money.total("total_revenue").alias("total_revenue"), F.expr(
            "sum(total_quantity) AS total_quantity"
        )
        return combined.groupBy(*STORE_QUARTER_SCHEMA).agg(*agg_exprs)


def refresh_store_totals_from_feed(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    date_formats: Sequence[str] = dates.DATE_FORMATS,
) -> DataFrame:
    """Refresh quarterly store totals from the facts and feed. Late-arriving sales update the quarter they occurred in."""
    store_totals = StoreTotals(resolve_output_folder(spark, output, "store-totals"))
    feed = cleansing.read_feed(spark, data_dir)
    products = cleansing.read_products(spark, data_dir)
    store_totals.refresh(Star.open(spark, data_dir), feed, products, date_formats)
    return store_totals.totals.read()


def export_sales_detail(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export a denormalized sales table to ``<output>/sales_detail``, partitioned by year and month, and read it back.

    Any Parquet reader sees each fact exactly once. The export is fully staged before it is moved into place. The
    previous export is archived in ``<output>/_replaced`` and must be deleted manually. Rebalancing by week
    coalesces small months into few files and splits large ones across many tasks.
    """
    folder = resolve_output_folder(spark, output, "export")
    partition_columns = ["year_no", "month_no"]
    export_dir = folder / "sales_detail"
    if export_dir.exists() and not (export_dir / _EXPORT_MARKER).exists():
        raise FileExistsError(f"{export_dir} exists and isn't an earlier export")
    details = (
        Star.open(spark, data_dir)
        .joined(*SALES_DETAIL_SCHEMA)
        .withColumn("week", F.expr("day(full_date) DIV 8"))
    )
    staging_dir = OwnedFolder.under(folder / "_staging", "export")
    try:
        details.hint("rebalance", *partition_columns, "week").drop(
            "week"
        ).write.parquet(str(staging_dir), "append", partition_columns)
        (staging_dir / _EXPORT_MARKER).create()
        if export_dir.exists():
            export_dir.rename(
                OwnedFolder.under(folder / "_replaced", "export") / "sales_detail"
            )
        staging_dir.move_to(export_dir)
    finally:
        staging_dir.remove()
    return (
        spark.read.schema(to_ddl(SALES_DETAIL_SCHEMA))
        .parquet(str(export_dir))
        .select(*SALES_DETAIL_SCHEMA)
    )
