"""Quarantine for rejected order lines, which are stored unmodified until they can be reprocessed."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import parsing
from tillhouse.functions.dates import DATE_FORMATS
from tillhouse.operators.joins import anti_join_history, find_unmatched_rows
from tillhouse.operators.ranking import first_per_key
from tillhouse.plans import cleansing
from tillhouse.schemas import FACT_SCHEMA, FEED_SCHEMA, ORDER_LINE_KEY, STAR_TABLES
from tillhouse.sources.csv_files import FOUND_AT_SCHEMA
from tillhouse.storage.folders import Folder
from tillhouse.storage.scratch import Scratch, resolve_output_folder
from tillhouse.storage.tables import LogTable
from tillhouse.warehouse.store import Warehouse

BAD_QUANTITY = "bad_quantity"
UNKNOWN_PRODUCT = "unknown_product"

REJECTED_SCHEMA = {
    "line_no": "bigint",
    "reason": "string",
    **FEED_SCHEMA,
    **FOUND_AT_SCHEMA,
}
RECOVERED_SCHEMA = {
    "order_id": "string",
    "product_id": "string",
    "line_no": "bigint",
    "customer_id": "string",
    "sale_date": "date",
    "quantity": "int",
    "revenue": FACT_SCHEMA["revenue"],
}

# Deduplication key: each bad-quantity line gets its own, while duplicates of an unknown-product line share one.
_REJECTION_KEY = f"""named_struct(
    'order', coalesce(order_id, ''),
    'product', coalesce(product_id, ''),
    'line', IF(reason = '{BAD_QUANTITY}', coalesce(found_at, string(line_no)), NULL)
) AS case_id"""


def _get_unknown_product_keys(order_lines: DataFrame) -> DataFrame:
    """Return the rejection keys these order lines would have if their products were unknown."""
    return order_lines.selectExpr(
        *ORDER_LINE_KEY,
        f"'{UNKNOWN_PRODUCT}' AS reason",
        "'' AS found_at",
        "0L AS line_no",
    ).selectExpr(_REJECTION_KEY)


class Quarantine:
    """Append-only tables of ``rejected`` lines with their rejection reasons, and of the lines later ``recovered``.

    ``refused`` holds the rows rejected during import for each table in the star schema.
    """

    def __init__(self, folder: Folder):
        self.rejected = LogTable(folder / "rejected", REJECTED_SCHEMA)
        self.recovered = LogTable(folder / "recovered", RECOVERED_SCHEMA)
        self.refused = {
            name: LogTable(folder / f"refused/{name}", {**schema, "outcome": "string"})
            for name, schema in STAR_TABLES.items()
        }
        self.tables = (self.rejected, self.recovered, *self.refused.values())

    @classmethod
    def of(cls, warehouse: Warehouse) -> Quarantine:
        return cls(warehouse.folder / "quarantine")

    def add(
        self, feed: DataFrame, products: DataFrame, seen_keys: DataFrame | None = None
    ) -> None:
        """Quarantine the feed's invalid lines, skipping any that are already quarantined.

        A line with a valid quantity that matches ``seen_keys`` is skipped as a duplicate, even if its product is unknown.
        """
        if "found_at" not in feed.columns:
            feed = feed.withColumn("found_at", F.lit(None).cast("string"))
        has_valid_quantity = parsing.is_quantity("quantity")
        # An empty ID never matches the cleaned product master, so one pass finds both bad quantities and unknown products.
        join_key = F.when(
            has_valid_quantity, parsing.coalesce_empty("product_id")
        ).otherwise("")
        lines = feed.withColumns(
            {"sent_product_id": F.col("product_id"), "product_id": join_key}
        )
        reason = F.when(has_valid_quantity, UNKNOWN_PRODUCT).otherwise(BAD_QUANTITY)
        with Scratch(feed.sparkSession) as scratch:
            rejections = (
                find_unmatched_rows(lines, products.select("product_id"), scratch.keep)
                .withColumns({"reason": reason, "product_id": F.col("sent_product_id")})
                .selectExpr(*REJECTED_SCHEMA, _REJECTION_KEY)
            )
            unique_rejections = first_per_key(rejections, ["case_id"])
            existing_keys = self.rejected.read().selectExpr(_REJECTION_KEY)
            if seen_keys is not None:
                existing_keys = existing_keys.union(
                    _get_unknown_product_keys(seen_keys)
                )
            self.rejected.append(
                anti_join_history(unique_rejections, existing_keys, scratch.keep)
            )

    def lines(self) -> DataFrame:
        """Return all rejected lines with their raw values and rejection reason."""
        return self.rejected.read().drop(*FOUND_AT_SCHEMA)

    def waiting(self) -> DataFrame:
        """Return the rejected lines that have not been recovered."""
        recovered_keys = _get_unknown_product_keys(self.recovered.read())
        return (
            self.rejected.read()
            .selectExpr("*", _REJECTION_KEY)
            .join(recovered_keys, "case_id", "left_anti")
            .drop("case_id")
        )

    def recover(
        self,
        products: DataFrame,
        date_formats: Sequence[str],
        load_fn: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Recover pending lines whose product is in ``products``, using the prices from that table.

        ``load_fn`` receives them as feed lines before they are marked as recovered. It must be idempotent,
        because a failure between the two steps causes the same lines to be passed again.
        """
        if not self.rejected.commits():
            return
        unknown_product_lines = cleansing.fill_null_strings(
            self.waiting().filter(f"reason = '{UNKNOWN_PRODUCT}'").drop("reason")
        )
        with Scratch(self.rejected.folder.spark) as scratch:
            matched_lines = scratch.keep(
                cleansing.join_products(
                    unknown_product_lines, products.select("product_id"), "left_semi"
                )
            )
            if matched_lines.isEmpty():
                return
            if load_fn is not None:
                load_fn(matched_lines)
            self.recovered.append(
                cleansing.build_sales(
                    matched_lines,
                    products,
                    RECOVERED_SCHEMA["revenue"],
                    date_formats=date_formats,
                )
            )


def replay_quarantined_lines(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    date_formats: Sequence[str] = DATE_FORMATS,
) -> DataFrame:
    """Recover lines rejected for an unknown product that is now listed in ``product_additions``.

    Lines whose product is still unknown stay in quarantine. Replaying is idempotent.
    """
    quarantine = Quarantine(resolve_output_folder(spark, output, "quarantine"))
    quarantine.add(
        cleansing.read_feed(spark, data_dir), cleansing.read_products(spark, data_dir)
    )
    quarantine.recover(
        cleansing.read_products(spark, data_dir, "product_additions"), date_formats
    )
    return quarantine.recovered.read()
