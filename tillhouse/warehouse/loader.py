"""Load order lines into the star schema. Batch and streaming loads both use :meth:`Loader.load`.

Writes are idempotent: each inserts only missing rows. Dimension rows are committed before the facts that
reference them. A load can therefore fail at any point, or be rerun from the start, without losing or duplicating
rows, and readers never see orphaned facts. A batch fails if a concurrent load commits first.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import DATE_FORMATS, FALLBACK_DATE
from tillhouse.operators.joins import fits_broadcast
from tillhouse.operators.ranking import RangeBuckets
from tillhouse.plans import cleansing
from tillhouse.plans.audits import audit_totals
from tillhouse.plans.star import Star
from tillhouse.schemas import (
    DIMENSIONS,
    FACT_SCHEMA,
    FACT_TABLE,
    FEED_SCHEMA,
    ORDER_LINE_KEY,
    PRODUCT,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.csv_files import (
    CUSTOMER_HEADERS,
    PRODUCT_HEADERS,
    read_csv,
    read_feed_csv,
)
from tillhouse.sources.tables import read_table
from tillhouse.storage.scratch import Materializer, Scratch, materialize
from tillhouse.warehouse.dimensions import DimensionMerge
from tillhouse.warehouse.keys import SurrogateKeyGenerator, in_arrival_order
from tillhouse.warehouse.quarantine import Quarantine
from tillhouse.warehouse.store import SALE_YEAR, Warehouse

log = logging.getLogger(__name__)

_ID_COLUMNS = (*ORDER_LINE_KEY, "customer_id", "supplier_id", "store_id")
_SALE_COLUMNS = (
    "line_no",
    *_ID_COLUMNS,
    "sale_date",
    "date_defaulted",
    "quantity",
    "revenue",
)


class Loader:
    """Loads feed lines into one warehouse. Master data is cleaned once at initialization and never refreshed.

    Dates are parsed with the first matching format in ``date_formats``. Sales with an unparseable date get the
    fallback date, trigger a warning, and are counted in ``defaulted_dates`` once stored.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        product_master: DataFrame,
        customer_master: DataFrame,
        date_formats: Sequence[str] = DATE_FORMATS,
    ):
        self.warehouse = warehouse
        self.date_formats = date_formats
        self.defaulted_dates = 0
        self.quarantine = Quarantine.of(warehouse)
        self.products, self.customers = run_concurrently(
            warehouse.spark,
            lambda: materialize(cleansing.clean_products(product_master)),
            lambda: materialize(cleansing.clean_customers(customer_master)),
        )

    @classmethod
    def from_tables(
        cls,
        warehouse: Warehouse,
        data_dir: str,
        date_formats: Sequence[str] = DATE_FORMATS,
    ) -> Loader:
        """Create a loader from the product and customer master tables in ``data_dir``."""
        masters = (
            read_table(warehouse.spark, data_dir, table)
            for table in ("product_master", "customer_master")
        )
        return cls(warehouse, *masters, date_formats)

    @classmethod
    def from_csv(
        cls,
        warehouse: Warehouse,
        products: str,
        customers: str,
        line_breaks: bool = True,
        date_formats: Sequence[str] = DATE_FORMATS,
    ) -> Loader:
        """Create a loader from product and customer master CSVs. Each path can be a file or a directory."""
        read_master = partial(read_csv, warehouse.spark, line_breaks=line_breaks)
        readers = partial(read_master, products, PRODUCT_HEADERS), partial(
            read_master, customers, CUSTOMER_HEADERS
        )
        return cls(
            warehouse, *run_concurrently(warehouse.spark, *readers), date_formats
        )

    def recover(self) -> None:
        """Reprocess quarantined lines whose product is now in the product master.

        Each run calls this first, so a recovered line takes precedence over any later duplicate.
        """
        self.quarantine.recover(self.products, self.date_formats, self._load_sales)

    def load(
        self, feed: DataFrame, first_commit: int = 0, seen_keys: DataFrame | None = None
    ) -> None:
        """Append the feed's new sales to the fact table in a single commit, and quarantine invalid lines.

        If no line can duplicate a fact committed before ``first_commit``, pass it to skip scanning those commits.
        Lines matching ``seen_keys`` are duplicates, and are quarantined only if their quantity is invalid.
        """
        run_concurrently(
            self.warehouse.spark,
            partial(self._load_sales, feed, first_commit, seen_keys),
            partial(self.quarantine.add, feed, self.products, seen_keys),
        )
        if not self.warehouse.is_current():
            raise RuntimeError(
                f"{self.warehouse.location} was reset or compacted; start the load again"
            )

    def _load_sales(
        self, feed: DataFrame, first_commit: int = 0, seen_keys: DataFrame | None = None
    ) -> None:
        spark = self.warehouse.spark
        commits = self.warehouse.next_commits()
        with Scratch(spark) as scratch:
            get_new_sales = partial(
                self._new_sales,
                feed.select(*FEED_SCHEMA),
                first_commit,
                seen_keys,
                scratch.keep,
            )
            get_line_ranges = partial(RangeBuckets.of, feed, "line_no")
            new_sales, ranges, max_keys = run_concurrently(
                spark, get_new_sales, get_line_ranges, self.warehouse.highest_keys
            )
            sales = in_arrival_order(new_sales, scratch.keep, ranges)
            sales_count, defaulted_count = sales.selectExpr(
                "count(*)", "count_if(date_defaulted)"
            ).first()
            if sales_count == 0:
                return
            merge = DimensionMerge(
                self.warehouse, SurrogateKeyGenerator(max_keys, scratch.keep), commits
            )
            run_concurrently(
                spark,
                lambda: merge.add_products(
                    scratch.keep(cleansing.get_sold_products(sales, self.products))
                ),
                partial(merge.add_customers, sales, self.customers),
                partial(merge.add_dates, sales),
            )
            self.warehouse.publish(*(dim.table for dim in DIMENSIONS))
            self.commit_facts(sales, merge)
        self.warehouse.publish(FACT_TABLE)
        self.defaulted_dates += defaulted_count
        log.info("stored %d new facts as commit %d", sales_count, commits[FACT_TABLE])
        if defaulted_count:
            log.warning(
                "%d of %d sales have no readable date and were booked on %s",
                defaulted_count,
                sales_count,
                FALLBACK_DATE,
            )

    def _new_sales(
        self,
        feed: DataFrame,
        first_commit: int,
        seen_keys: DataFrame | None,
        keep: Materializer,
    ) -> DataFrame:
        """Build sales, deduplicating against the fact table since it outlives checkpoints and includes imported history."""
        if any(commit >= first_commit for commit in self.warehouse.facts.commits()):
            history = Star(
                self.warehouse.facts.read(first_commit), self.warehouse.members
            )
            loaded_keys = history.lines_of_orders(
                cleansing.fill_null_strings(feed).select("order_id"), keep
            )
            seen_keys = (
                loaded_keys if seen_keys is None else seen_keys.unionByName(loaded_keys)
            )
        products = self.products
        columns = _SALE_COLUMNS
        product_keys = self.warehouse.keys(PRODUCT)
        if not fits_broadcast(product_keys):
            # Pre-join the keys so one shuffle by product looks up both the price and any existing surrogate key.
            products = products.join(product_keys, "product_id", "left")
            columns = (*_SALE_COLUMNS, PRODUCT.key)
        sales = cleansing.build_sales(
            feed, products, FACT_SCHEMA["revenue"], seen_keys, self.date_formats
        )
        return sales.selectExpr(*columns)

    def commit_facts(self, sales: DataFrame, merge: DimensionMerge) -> None:
        """Resolve surrogate keys and append the facts. This is the batch's final write and makes its sales visible."""
        dated_sales = sales.withColumns(
            {"full_date": F.col("sale_date"), SALE_YEAR: F.year("sale_date")}
        )
        facts = merge.keys.assign(dated_sales, "sales_id")
        if PRODUCT.key in facts.columns:
            new_product_facts = facts.filter(F.isnull(PRODUCT.key)).drop(PRODUCT.key)
            new_product_facts = merge.with_keys(
                new_product_facts, [PRODUCT], keys_like=new_product_facts
            )
            facts = facts.filter(F.isnotnull(PRODUCT.key)).unionByName(
                new_product_facts
            )
        unresolved_dims = [dim for dim in DIMENSIONS if dim.key not in facts.columns]
        self.warehouse.facts.append_or_fail(
            merge.with_keys(facts, unresolved_dims, keys_like=dated_sales),
            merge.commits[FACT_TABLE],
        )


def read_stored_sales(star: Star, *columns: str) -> DataFrame:
    """Select ``columns`` from the facts joined to their dimensions; ``sale_date`` is an alias for ``full_date``."""
    return star.joined(
        *("full_date" if name == "sale_date" else name for name in columns)
    ).toDF(*columns)


def load_csv(
    spark: SparkSession,
    feed: str,
    products: str,
    customers: str,
    warehouse: str,
    line_breaks: bool = True,
    date_formats: Sequence[str] = DATE_FORMATS,
) -> DataFrame:
    """Backfill a warehouse from the three CSV sources in a single idempotent batch.

    Returns all stored facts joined to their dimensions.
    """
    target = Warehouse.setup(spark, warehouse)
    with Scratch(spark) as scratch:
        lines, loader = run_concurrently(
            spark,
            lambda: scratch.keep(
                read_feed_csv(spark, feed, line_breaks, keep=scratch.keep)
            ),
            partial(
                Loader.from_csv, target, products, customers, line_breaks, date_formats
            ),
        )
        loader.recover()
        loader.load(lines)
    attribute_columns = (
        *ORDER_LINE_KEY,
        "customer_id",
        "product_category",
        "occupation",
    )
    return read_stored_sales(
        Star.of(target), *attribute_columns, "sale_date", "quantity", "revenue"
    )


def load_recovered_lines(
    spark: SparkSession,
    data_dir: str,
    warehouse: str,
    date_formats: Sequence[str] = DATE_FORMATS,
) -> DataFrame:
    """Load a warehouse's quarantined lines whose product is in the supplemental ``product_additions`` table.

    Returns all lines that the warehouse has recovered so far.
    """
    masters = (
        read_table(spark, data_dir, table)
        for table in ("product_additions", "customer_master")
    )
    loader = Loader(Warehouse(spark, warehouse), *masters, date_formats)
    loader.recover()
    return loader.quarantine.recovered.read()


def load_and_audit(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    date_formats: Sequence[str] = DATE_FORMATS,
) -> DataFrame:
    """Load the feed in one batch, then reconcile the stored row count, revenue and quantity against the sources."""
    loader = Loader.from_tables(
        Warehouse.setup(spark, warehouse), data_dir, date_formats
    )
    feed = cleansing.read_feed(spark, data_dir)
    loader.recover()
    loader.load(feed)
    audit = audit_totals(
        feed, cleansing.read_products(spark, data_dir), loader.warehouse.facts.read()
    )
    return audit.metrics.select("metric", "expected", "actual", "status")
