"""The main job: stream order lines into the star schema."""

from __future__ import annotations

from collections.abc import Sequence
from uuid import NAMESPACE_URL, uuid5

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import dates, parsing
from tillhouse.functions.dates import DATE_FORMATS
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import first_per_key
from tillhouse.plans.cleansing import fill_null_strings, filter_valid_lines, read_feed
from tillhouse.plans.star import Star
from tillhouse.schemas import CUSTOMER, FACT_TABLE, ORDER_LINE_KEY, PRODUCT, STAR_TABLES
from tillhouse.session import UNSORTED_WRITE_SETTINGS, session_defaults
from tillhouse.sources.csv_arrivals import CsvFeedInbox
from tillhouse.sources.tables import ALL_FILES, read_table, stream_parquet
from tillhouse.storage.folders import ProgressMarker, Folder
from tillhouse.storage.scratch import Materializer, Scratch
from tillhouse.storage.tables import AppendTable
from tillhouse.streaming.dedup import seen_keys, unseen_keys
from tillhouse.streaming.job import ROCKSDB_STATE_SETTINGS, StreamJob
from tillhouse.streaming.monitor import KpiBoard
from tillhouse.warehouse.loader import Loader, read_stored_sales
from tillhouse.warehouse.store import Warehouse

_HASH_JOIN_SETTINGS = {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m"}
"""Let AQE use a shuffled hash join, which avoids sorting, when every partition of a dimension is small."""


class StreamingLoad(StreamJob):
    """Loads each micro-batch of feed lines as one commit.

    The state store holds every order line key, so a batch is deduplicated without scanning existing facts. Facts
    written by an import or another load are read once and streamed into the state alongside the feed. Compacted
    facts are reread only if some of them are missing from the state.

    Args:
        progress: Name of the checkpoint folder inside the warehouse; use one name per source.
            The checkpoint is only an optimization: without it the load rereads everything but is still idempotent.
        board: KPI tracker updated after each batch. It reads the fact table's commits rather than the
            micro-batches, so the KPIs always match the stored facts.
    """

    output_mode = "update"
    settings = ROCKSDB_STATE_SETTINGS

    def __init__(
        self, loader: Loader, progress: str = "feed", board: KpiBoard | None = None
    ):
        super().__init__(loader.warehouse.spark, loader.warehouse.progress / progress)
        self.loader, self._board = loader, board
        self._known_lines = AppendTable(
            self.folder / "known_lines", dict.fromkeys(ORDER_LINE_KEY, "string")
        )
        self._finished = ProgressMarker(self.folder / "finished")
        self._last_batch = -1
        # The first fact commit not yet sent to the state store, and the first that may still be missing from it.
        self._first_unsent = self._first_unknown = 0
        self._lists_unseen = False

    @classmethod
    def of_source(
        cls, loader: Loader, source_path: str, board: KpiBoard | None = None
    ) -> StreamingLoad:
        """Create a load whose checkpoint name is derived from ``source_path``."""
        return cls(
            loader,
            uuid5(NAMESPACE_URL, str(Folder(loader.warehouse.spark, source_path))).hex,
            board,
        )

    def brings_own_rows(self) -> bool:
        """Return whether existing facts seed a new state. Batching them with the feed saves a lookup per duplicate."""
        return not self.has_checkpoint() and self._end_of_facts() > 0

    def before_start(self) -> None:
        if self._finished.get() and not self.has_checkpoint():
            raise RuntimeError(
                f"{self.folder} has progress but no checkpoint; remove all of it to start again"
            )
        self.loader.recover()
        self._known_lines.folder.create()
        self._last_batch, generation, next_commit = self._finished.get() or (-1, 0, 0)
        self._first_unsent = self._first_unknown = self.loader.warehouse.first_unread(
            generation, next_commit
        )
        self._lists_unseen = self._end_of_facts() > self._first_unsent
        self._send_other_facts()
        if not self.has_checkpoint():
            # Only a batch started by a previous run could be processed before these facts reach the state.
            self._first_unknown = self._first_unsent
        self._publish()

    def transform(self, stream: DataFrame) -> DataFrame:
        """Return the feed lines, plus a row with ``listed`` set for each previously seen order line key in the batch.

        Duplicates are usually rare. A run that starts by seeding the state with other facts would emit all of
        their keys, so it emits the unseen keys instead.
        """
        known_keys = stream_parquet(
            self.spark,
            str(self._known_lines.folder),
            self._known_lines.schema,
            ALL_FILES,
        )
        select_keys = unseen_keys if self._lists_unseen else seen_keys
        listed_keys = select_keys(
            filter_valid_lines(stream).select(*ORDER_LINE_KEY),
            fill_null_strings(known_keys),
        )
        return stream.unionByName(
            listed_keys.select(F.struct(*ORDER_LINE_KEY).alias("listed")),
            allowMissingColumns=True,
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(self.spark) as scratch, session_defaults(
            self.spark, _HASH_JOIN_SETTINGS | UNSORTED_WRITE_SETTINGS
        ):
            materialized_df = scratch.keep(batch_df)
            if batch_id > self._last_batch:
                self._send_other_facts()
                feed = materialized_df.filter("listed IS NULL").drop("listed")
                if not feed.isEmpty():
                    self._load(
                        feed, materialized_df.select("listed").dropna(), scratch.keep
                    )
                self._first_unsent = self._first_unknown = self._end_of_facts()
                self._finished.set(
                    batch_id, self.loader.warehouse.generation, self._first_unsent
                )
        self._publish()

    def _load(
        self, feed: DataFrame, listed_keys: DataFrame, materializer: Materializer
    ) -> None:
        # Materialize the keys separately from the lines so Spark has size statistics to plan the join.
        keys = materializer(listed_keys)
        if self._lists_unseen:
            self.loader.load(
                _filter_unseen_or_invalid(feed, keys, materializer), self._first_unknown
            )
        else:
            self.loader.load(feed, self._first_unknown, keys.select("listed.*"))

    def _end_of_facts(self) -> int:
        return max(self.loader.warehouse.facts.commits(), default=-1) + 1

    def _send_other_facts(self) -> None:
        warehouse = self.loader.warehouse
        next_commit = self._end_of_facts()
        if next_commit > self._first_unsent:
            unsent_star = Star(
                warehouse.facts.read(self._first_unsent, next_commit - 1),
                warehouse.members,
            )
            self._known_lines.append(unsent_star.joined(*ORDER_LINE_KEY))
            self._first_unsent = next_commit

    def _publish(self) -> None:
        if self._board is not None:
            self._board.catch_up(self.loader.warehouse.facts)


def _with_order_line_key(feed: DataFrame) -> DataFrame:
    return feed.withColumn(
        "listed",
        F.struct(
            *(parsing.coalesce_empty(name).alias(name) for name in ORDER_LINE_KEY)
        ),
    )


def _filter_unseen_or_invalid(
    feed: DataFrame, new_keys: DataFrame, materializer: Materializer
) -> DataFrame:
    """Return the unmodified lines whose key is in ``new_keys`` or that will be quarantined for an invalid quantity."""
    has_valid_quantity = parsing.is_quantity("quantity")
    new_lines = lookup_join(
        _with_order_line_key(feed.filter(has_valid_quantity)),
        new_keys,
        "listed",
        "left_semi",
    ).drop("listed")
    return materializer(new_lines.unionByName(feed.filter(~has_valid_quantity)))


def _replay_feed(
    warehouse: Warehouse,
    data_dir: str,
    batch_lines: int | None,
    date_formats: Sequence[str],
    board: KpiBoard | None = None,
) -> None:
    job = StreamingLoad.of_source(
        Loader.from_tables(warehouse, data_dir, date_formats), data_dir, board
    )
    job.replay(read_feed(warehouse.spark, data_dir), batch_lines)


def stream_load_new_warehouse(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    batch_lines: int | None = None,
    date_formats: Sequence[str] = DATE_FORMATS,
) -> DataFrame:
    """Stream the feed into a new warehouse: deduplicate, enrich with master data, and load facts and dimensions.

    Lines with an invalid quantity or an unknown product are quarantined; lines with an unknown
    customer are still loaded. Returns all stored facts, joined to the stored dimensions.
    """
    target = Warehouse.setup(spark, warehouse)
    _replay_feed(target, data_dir, batch_lines, date_formats)
    id_columns = (*ORDER_LINE_KEY, "customer_id", "supplier_id", "store_id")
    return read_stored_sales(
        Star.of(target), *id_columns, "sale_date", "quantity", "revenue"
    )


def stream_load_existing_warehouse(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    batch_lines: int | None = None,
    date_formats: Sequence[str] = DATE_FORMATS,
) -> DataFrame:
    """Stream the feed into a copy of the star schema in ``data_dir``, reusing its keys and skipping existing lines.

    Returns the appended facts. ``old_customer_key`` and ``old_product_key`` hold a fact's surrogate keys if
    those dimension members existed before the load, and are null otherwise.
    """
    target = Warehouse.setup(spark, warehouse)
    target.import_history(
        {table: read_table(spark, data_dir, table) for table in STAR_TABLES}
    )
    _replay_feed(target, data_dir, batch_lines, date_formats)

    appended = Star.of(target).with_facts(target.loaded(FACT_TABLE))
    columns = (*ORDER_LINE_KEY, "customer_id", "sale_date", "quantity", "revenue")
    sales = read_stored_sales(appended, *columns, CUSTOMER.key, PRODUCT.key)
    for dim in (CUSTOMER, PRODUCT):
        existing_members = target.imported(dim.table).selectExpr(
            dim.key, f"{dim.key} AS old_{dim.key}"
        )
        sales = lookup_join(
            sales, existing_members, dim.key, "left", keys_like=appended.facts
        )
    return sales.select(*columns, "old_customer_key", "old_product_key")


def stream_load_csv(
    spark: SparkSession,
    feed: str,
    products: str,
    customers: str,
    warehouse: str,
    files_per_batch: int | None = None,
    follow: bool = False,
    line_breaks: bool = True,
    date_formats: Sequence[str] = DATE_FORMATS,
) -> DataFrame:
    """Stream the CSV files at ``feed`` into a warehouse, updating the KPIs after each batch.

    Files are ordered by age and then by name, regardless of batching. A rerun processes only new files;
    with ``follow`` the job keeps polling for them. Returns the latest published KPIs.
    """
    loader = Loader.from_csv(
        Warehouse.setup(spark, warehouse),
        products,
        customers,
        line_breaks,
        date_formats,
    )
    kpi_tracker = KpiBoard.of(loader.warehouse)
    job = StreamingLoad.of_source(loader, feed, kpi_tracker)
    job.consume(
        CsvFeedInbox(feed, job.inbox_folder, files_per_batch, line_breaks), follow
    )
    return kpi_tracker.current()


def load_with_live_kpis(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    batch_lines: int | None = None,
    date_formats: Sequence[str] = DATE_FORMATS,
) -> DataFrame:
    """Run the streaming load, updating the KPIs after each batch, and return the latest published values."""
    target = Warehouse.setup(spark, warehouse)
    kpi_tracker = KpiBoard.of(target)
    _replay_feed(target, data_dir, batch_lines, date_formats, kpi_tracker)
    return kpi_tracker.current()


def load_and_count_date_formats(
    loader: Loader, feed: DataFrame, batch_lines: int | None = None
) -> DataFrame:
    """Stream a feed into the loader's warehouse and count the stored facts parsed with each date format.

    Returns one row per ``format_no`` (1-based) and ``sale_date``. Format 0 marks sales with an unparseable date,
    which distinguishes them from sales actually made on the fallback date.
    """
    StreamingLoad(loader).replay(feed, batch_lines)
    format_no = dates.matching_format_index("order_date", loader.date_formats).alias(
        "format_no"
    )
    # Using the format index instead of the date string avoids sorting the lines twice during deduplication.
    line_formats = first_per_key(
        filter_valid_lines(feed).select("line_no", *ORDER_LINE_KEY, format_no),
        ORDER_LINE_KEY,
    )
    stored_sales = read_stored_sales(
        Star.of(loader.warehouse), *ORDER_LINE_KEY, "sale_date", "quantity"
    )
    agg_exprs = F.expr("count(*) AS fact_count"), F.expr(
        "sum(quantity) AS total_quantity"
    )
    return (
        stored_sales.join(line_formats, ORDER_LINE_KEY)
        .groupBy("format_no", "sale_date")
        .agg(*agg_exprs)
    )
