"""Standalone streaming jobs for individual load stages: landing, enrichment and quarantine.

Master tables are joined per micro-batch, so the batch's hot keys can be salted when a master is too
large to broadcast. Each master is materialized when the job is created; restart the job to pick
up changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import cleansing
from tillhouse.schemas import DEMOGRAPHICS, FEED_SCHEMA
from tillhouse.sources.csv_files import stream_feed_csv, with_line_numbers
from tillhouse.sources.tables import stream_table
from tillhouse.storage.folders import Folder
from tillhouse.storage.scratch import Scratch, materialize
from tillhouse.storage.tables import AppendTable
from tillhouse.streaming.job import StreamJob, TableJob
from tillhouse.warehouse.quarantine import Quarantine

LINE_NUMBERS_PER_BATCH = 2**36
"""Size of the line number range reserved for each batch when the files have no ``line_no``."""

LINES_WITH_PRODUCT_SCHEMA = {
    "line_no": "bigint",
    "order_id": "string",
    "product_id": "string",
    "product_category": "string",
    "price": cleansing.LIST_PRICE_TYPE,
    "supplier_id": "bigint",
    "supplier_name": "string",
    "store_id": "bigint",
    "store_name": "string",
}
LINES_WITH_CUSTOMER_SCHEMA = {
    "line_no": "bigint",
    "customer_id": "string",
    "known_customer": "boolean",
    **dict.fromkeys(DEMOGRAPHICS, "string"),
    "marital_status": "int",
}


class FeedLanding(TableJob):
    """Appends each incoming line to a landing table exactly once, with text unchanged and nulls as empty strings."""

    def __init__(self, spark: SparkSession, folder: str | Folder | None = None):
        super().__init__(spark, folder)
        self.table = AppendTable(self.folder / "landed_lines", FEED_SCHEMA)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(self.spark) as scratch:
            lines = with_line_numbers(
                batch_df, batch_id * LINE_NUMBERS_PER_BATCH, scratch.keep
            )
            self.table.append(cleansing.fill_null_strings(lines), batch_id)


class ProductJoin(TableJob):
    """Writes each line that matches the cleaned product master, enriched with category, price, supplier and store."""

    reads = ("line_no", "order_id", "product_id")

    def __init__(self, products: DataFrame, folder: str | Folder | None = None):
        super().__init__(products.sparkSession, folder)
        self.table = AppendTable(
            self.folder / "joined_lines", LINES_WITH_PRODUCT_SCHEMA
        )
        self._products = materialize(products)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.append(
            cleansing.join_products(
                cleansing.fill_null_strings(batch_df), self._products
            ),
            batch_id,
        )


class CustomerLookup(TableJob):
    """Writes every line with demographics from the cleaned customer master, or nulls for unmatched customers."""

    reads = ("line_no", "customer_id")

    def __init__(self, customers: DataFrame, folder: str | Folder | None = None):
        super().__init__(customers.sparkSession, folder)
        self.table = AppendTable(
            self.folder / "enriched_lines", LINES_WITH_CUSTOMER_SCHEMA
        )
        self._customers = materialize(customers)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.append(
            cleansing.join_customers(
                cleansing.fill_null_strings(batch_df), self._customers
            ),
            batch_id,
        )


class FeedValidator(StreamJob):
    """Routes a stream's invalid lines to a :class:`Quarantine`."""

    def __init__(self, products: DataFrame, folder: str | Folder | None = None):
        super().__init__(products.sparkSession, folder)
        self.quarantine = Quarantine(self.folder)
        self._products = materialize(products.select("product_id"))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.quarantine.add(batch_df, self._products)


def land_csv_folder(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    follow: bool = False,
    line_breaks: bool = True,
) -> DataFrame:
    """Ingest order lines from a folder of CSV files into a landing table, a limited number of files per batch.

    Rerunning with the same ``output`` processes only new files. Files are processed oldest
    first; the order of files with the same timestamp is undefined.
    """
    job = FeedLanding(spark, output)
    job.run(
        stream_feed_csv(spark, folder, files_per_batch, line_breaks, wait=follow),
        follow,
    )
    return job.result()


def stream_product_join(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    follow: bool = False,
) -> DataFrame:
    """Enrich incoming order lines with product category, price, supplier and store, dropping unmatched lines."""
    job = ProductJoin(cleansing.read_products(spark, data_dir), output)
    job.run(stream_table(spark, data_dir, "transaction_feed", files_per_batch), follow)
    return job.result()


def stream_customer_lookup(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    follow: bool = False,
) -> DataFrame:
    """Enrich incoming order lines with customer demographics, keeping unmatched lines.

    ``Unknown`` means the value is missing from the master record; null means there is no master record.
    """
    job = CustomerLookup(cleansing.read_customers(spark, data_dir), output)
    job.run(stream_table(spark, data_dir, "transaction_feed", files_per_batch), follow)
    return job.result()


def stream_quarantine(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_lines: int | None = None,
) -> DataFrame:
    """Quarantine, with a reason, lines with an invalid quantity and each order's first line for an unknown product."""
    job = FeedValidator(cleansing.read_products(spark, data_dir), output)
    job.replay(cleansing.read_feed(spark, data_dir), batch_lines)
    return job.quarantine.lines()
