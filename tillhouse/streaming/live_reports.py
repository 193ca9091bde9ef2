"""Streaming reports maintained as stored tables. There is no watermark: late sales always count toward their sale date.

Tables are partitioned by month, and a batch reads and overwrites only the affected partitions. Dimensions are joined
per batch, after the facts are aggregated, so a job can stream from a warehouse that is still being loaded.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions import money
from tillhouse.functions.dates import DATE_FORMATS
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import filter_top_ranked
from tillhouse.plans import cleansing
from tillhouse.plans.reports import SPIKE_FACTOR, TOP_N
from tillhouse.plans.star import Star
from tillhouse.schemas import ORDER_LINE_KEY, TOTAL_TYPE, Schema
from tillhouse.storage.folders import Folder
from tillhouse.storage.scratch import Materializer, Scratch, materialize
from tillhouse.storage.tables import PartitionedTable, SnapshotTable
from tillhouse.streaming.dedup import deduplicate_stream
from tillhouse.streaming.facts import run_fact_stream
from tillhouse.streaming.job import ROCKSDB_STATE_SETTINGS, TableJob

_PRODUCT_DAY_KEY = ["product_key", "date_key"]
_PRODUCT_BUCKET = "pmod(xxhash64(product_id), 16)"


def _month_index_sql(date_col: str) -> str:
    return f"12 * year({date_col}) + month({date_col})"


class DailyRevenue(TableJob):
    """Aggregates sale count, quantity and revenue per day and product category from the raw feed."""

    output_mode = "update"
    settings = ROCKSDB_STATE_SETTINGS

    def __init__(
        self,
        products: DataFrame,
        folder: str | Folder | None = None,
        date_formats: Sequence[str] = DATE_FORMATS,
    ):
        super().__init__(products.sparkSession, folder)
        key_schema = {"sale_date": "date", "product_category": "string"}
        metric_schema = {
            "sale_count": "bigint",
            "total_quantity": "bigint",
            "total_revenue": TOTAL_TYPE,
        }
        self.table = PartitionedTable(
            self.folder / "daily_revenue",
            key_schema | metric_schema,
            _month_index_sql("sale_date"),
        )
        self._key = list(key_schema)
        self._date_formats = date_formats
        self._products = materialize(
            products.select("product_id", "product_category", "exact_price")
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(
            cleansing.filter_valid_lines(stream).drop("customer_id"), ORDER_LINE_KEY
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(self.spark) as scratch:
            lines = cleansing.join_products(scratch.keep(batch_df), self._products)
            count_exprs = F.expr("count(*) AS sale_count"), F.expr(
                "sum(quantity) AS total_quantity"
            )
            grouped = cleansing.with_sale_date_and_revenue(
                lines, date_formats=self._date_formats
            ).groupBy(*self._key)
            increments = scratch.keep(
                grouped.agg(*count_exprs, money.total("revenue").alias("total_revenue"))
            )
            self.table.add(
                self.table.parts_of(increments), increments, self._key, batch_id
            )


class StoreQuarterlySales(TableJob):
    """Aggregates revenue and quantity per store name and quarter. The state holds running totals per store and day."""

    output_mode = "complete"

    def __init__(self, star: Star, folder: str | Folder | None = None):
        super().__init__(star.facts.sparkSession, folder)
        key_schema = {"store_name": "string", "year_no": "int", "quarter_no": "int"}
        metric_schema = {"total_revenue": TOTAL_TYPE, "total_quantity": "bigint"}
        self.table = SnapshotTable(
            self.folder / "store_quarterly_sales", key_schema | metric_schema
        )
        self._star, self._key = star, list(key_schema)

    def transform(self, stream: DataFrame) -> DataFrame:
        sum_exprs = (
            F.expr(f"sum({name}) AS {name}") for name in ("revenue", "quantity")
        )
        return stream.groupBy("store_key", "date_key").agg(*sum_exprs)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(self.spark) as scratch:
            self.table.replace(
                self._star.with_facts(scratch.keep(batch_df)).totals(*self._key),
                batch_id,
            )


class _ProductDailyRevenueJob(TableJob):
    """Base class for reports derived from revenue per product and day.

    The state store holds the running totals and emits only those updated by a batch. They are stored with the date
    attributes in ``calendar_schema`` and partitioned by ``month_expr``, so a report can read only the months it needs.
    """

    output_mode = "update"
    settings = ROCKSDB_STATE_SETTINGS
    table: PartitionedTable

    def __init__(
        self,
        star: Star,
        folder: str | Folder | None,
        calendar_schema: Schema,
        month_expr: str,
    ):
        super().__init__(star.facts.sparkSession, folder)
        schema = {
            **dict.fromkeys(_PRODUCT_DAY_KEY, "bigint"),
            "product_id": "string",
            **calendar_schema,
            "revenue": TOTAL_TYPE,
        }
        self._days = PartitionedTable(self.folder / "product_days", schema, month_expr)
        self._star = star

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.groupBy(*_PRODUCT_DAY_KEY).agg(
            money.total("revenue").alias("revenue")
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(self.spark) as scratch:
            changed = scratch.keep(
                self._star.with_facts(scratch.keep(batch_df)).joined(*self._days.schema)
            )
            if months := self._days.parts_of(changed):
                unchanged = self._days.read(months).join(
                    changed, _PRODUCT_DAY_KEY, "left_anti"
                )
                self._days.replace(months, unchanged.unionByName(changed), batch_id)
                self._publish(changed, months, batch_id, scratch.keep)

    @abstractmethod
    def _publish(
        self,
        changed: DataFrame,
        months: Sequence[int],
        batch_id: int,
        materializer: Materializer,
    ) -> None:
        """Update ``table`` from the ``changed`` daily totals, whose partitions are listed in ``months``."""


class MonthlyTopProducts(_ProductDailyRevenueJob):
    """Maintains each month's top products by revenue. Returns can lower a rank, so affected months are fully reranked."""

    def __init__(
        self, star: Star, folder: str | Folder | None = None, top: int = TOP_N
    ):
        self._month = {"year_no": "int", "month_no": "int"}
        partition_expr = "12L * year_no + month_no"
        super().__init__(star, folder, self._month, partition_expr)
        ranking_schema = {
            **self._month,
            "product_id": "string",
            "total_revenue": TOTAL_TYPE,
            "rank_no": "int",
        }
        self.table = PartitionedTable(
            self.folder / "top_products", ranking_schema, partition_expr
        )
        self._top = top

    def _publish(
        self,
        changed: DataFrame,
        months: Sequence[int],
        batch_id: int,
        materializer: Materializer,
    ) -> None:
        per_product = self._days.read(months).groupBy(*self._month, "product_id")
        totals = per_product.agg(money.total("revenue").alias("total_revenue"))
        self.table.replace(
            months,
            filter_top_ranked(
                totals, list(self._month), "total_revenue", self._top, "rank_no"
            ),
            batch_id,
        )


class RevenueSpikeAlerts(_ProductDailyRevenueJob):
    """Flags days on which a product's revenue exceeds ``factor`` times its average over earlier days.

    A fact changes the average for later days only. Using each product's lifetime totals, a batch therefore reads
    only from its earliest affected month onward, and rewrites only the partitions in which an alert changed.
    """

    def __init__(
        self,
        star: Star,
        folder: str | Folder | None = None,
        factor: float = SPIKE_FACTOR,
    ):
        super().__init__(
            star, folder, {"full_date": "date"}, _month_index_sql("full_date")
        )
        daily_schema = {
            "product_id": "string",
            "full_date": "date",
            "daily_revenue": TOTAL_TYPE,
        }
        alert_schema = daily_schema | {
            "earlier_days": "bigint",
            "earlier_average": "double",
        }
        lifetime_schema = {
            "product_id": "string",
            "days": "bigint",
            "revenue": TOTAL_TYPE,
        }
        self._lifetimes = PartitionedTable(
            self.folder / "lifetimes", lifetime_schema, _PRODUCT_BUCKET
        )
        self.table = PartitionedTable(
            self.folder / "alerts", alert_schema, _month_index_sql("full_date")
        )
        self._factor = factor

    def _publish(
        self,
        changed: DataFrame,
        months: Sequence[int],
        batch_id: int,
        materializer: Materializer,
    ) -> None:
        products = materializer(changed.select("product_id").distinct())
        buckets = self._lifetimes.parts_of(products)
        months_to_scan = [month for month in self._days.parts() if month >= months[0]]

        def sum_daily_revenue(df: DataFrame) -> DataFrame:
            per_day = lookup_join(df, products, "product_id", "left_semi").groupBy(
                "product_id", "full_date"
            )
            return per_day.agg(money.total("revenue").alias("daily_revenue"))

        additions = sum_daily_revenue(self._days.read(months)).selectExpr(
            "product_id", "1 AS days", "daily_revenue AS revenue"
        )
        retractions = sum_daily_revenue(
            self._days.read(months, before=batch_id)
        ).selectExpr("product_id", "-1", "-daily_revenue")
        self._lifetimes.add(
            buckets, additions.union(retractions), ["product_id"], batch_id
        )

        alerts = materializer(
            self._alerts(
                sum_daily_revenue(self._days.read(months_to_scan)).join(
                    self._lifetimes.read(buckets), "product_id"
                )
            )
        )
        previous_alerts = lookup_join(
            self.table.read(months_to_scan), products, "product_id", "left_semi"
        )
        changed_months = self.table.parts_of(
            alerts.union(previous_alerts)
            .groupBy(*alerts.columns)
            .count()
            .filter("count = 1")
        )
        other_alerts = lookup_join(
            self.table.read(changed_months), products, "product_id", "left_anti"
        )
        self.table.replace(
            changed_months,
            other_alerts.union(
                alerts.filter(
                    F.expr(_month_index_sql("full_date")).isin(changed_months)
                )
            ),
            batch_id,
        )

    def _alerts(self, daily_totals: DataFrame) -> DataFrame:
        """Return the spike days. Totals before a day are the lifetime totals minus that day and all later days."""
        reverse_window = (
            Window.partitionBy("product_id")
            .orderBy(F.desc("full_date"))
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        prior_totals = {
            "earlier_days": F.col("days") - F.count("*").over(reverse_window),
            "earlier_revenue": F.col("revenue")
            - F.sum("daily_revenue").over(reverse_window),
        }
        return (
            daily_totals.withColumns(prior_totals)
            .filter(
                money.exceeds_mean(
                    "daily_revenue", self._factor, "earlier_revenue", "earlier_days"
                )
            )
            .withColumn(
                "earlier_average",
                F.expr("CAST(earlier_revenue AS double) / earlier_days"),
            )
            .select(*self.table.schema)
        )


def stream_daily_revenue(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_lines: int | None = None,
    date_formats: Sequence[str] = DATE_FORMATS,
) -> DataFrame:
    """Maintain revenue per day and product category from the raw feed; late lines count toward their sale date."""
    job = DailyRevenue(cleansing.read_products(spark, data_dir), output, date_formats)
    job.replay(cleansing.read_feed(spark, data_dir), batch_lines)
    return job.result()


def stream_store_quarterly_sales(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    follow: bool = False,
) -> DataFrame:
    """Maintain the quarterly store sales view as a materialized table as facts arrive."""
    return run_fact_stream(
        spark, data_dir, StoreQuarterlySales, output, files_per_batch, follow
    )


def stream_top_products(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    follow: bool = False,
    top: int = TOP_N,
) -> DataFrame:
    """Maintain each month's top products by revenue as facts arrive; ties share a rank and are all included."""
    return run_fact_stream(
        spark,
        data_dir,
        partial(MonthlyTopProducts, top=top),
        output,
        files_per_batch,
        follow,
    )


def stream_revenue_spikes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    follow: bool = False,
    factor: float = SPIKE_FACTOR,
) -> DataFrame:
    """Alert when a product's daily revenue exceeds ``factor`` times its prior average; late facts can retract alerts."""
    return run_fact_stream(
        spark,
        data_dir,
        partial(RevenueSpikeAlerts, factor=factor),
        output,
        files_per_batch,
        follow,
    )
