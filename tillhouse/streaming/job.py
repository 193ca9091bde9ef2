"""Base classes for streaming jobs, providing a checkpoint and output folder and three run modes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Generator, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, closing, contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.session import session_defaults
from tillhouse.sources.inbox import Inbox
from tillhouse.sources.replay import FeedReplay
from tillhouse.storage.folders import Folder
from tillhouse.storage.scratch import resolve_output_folder
from tillhouse.storage.tables import AppendTable, PartitionedTable, SnapshotTable

REFRESH_SECONDS = 1.5

INBOX_POLL_SECONDS = 0.1

_CLEAR_EVERY_BATCHES = 16

ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}
"""Settings for large state: store it off-heap, checkpoint only changes, skip the read before each write, and
evict expired rows in the next batch instead of a separate no-data batch."""


class StreamJob(ABC):
    """Base class for streaming jobs. A new job on the same ``folder`` resumes from the last checkpoint."""

    reads: Sequence[str] = ("*",)
    """Input columns each batch requires; Spark can't prune columns across the ``foreachBatch`` boundary."""

    output_mode = "append"
    settings: Mapping[str, str] = {}
    """Default Spark settings for this job's query; values already set on the session take precedence."""

    def __init__(self, spark: SparkSession, folder: str | Folder | None = None):
        self.spark = spark
        self.folder = resolve_output_folder(spark, folder, type(self).__name__)
        self.inbox_folder = self.folder / "inbox"

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming query itself and can use Spark's state store."""
        return stream.select(*self.reads)

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. After a failure, Spark calls this again with the same rows and batch ID."""

    def has_checkpoint(self) -> bool:
        return (self.folder / "checkpoint/offsets").exists()

    def before_start(self) -> None:
        """Hook called at the start of every run."""

    def brings_own_rows(self) -> bool:
        """Return whether the first batch has rows from another source and should also include the first delivery."""
        return False

    def running(self) -> AbstractContextManager[None]:
        """Return a context manager that wraps :meth:`run`, for jobs that run a second query alongside their own."""
        return nullcontext()

    def start(
        self, stream: DataFrame, refresh_seconds: float = REFRESH_SECONDS
    ) -> StreamingQuery:
        """Start and return a query that polls for new data at the given trigger interval until stopped."""
        return self._start(
            stream, processingTime=f"{round(refresh_seconds * 1000)} milliseconds"
        )

    def run(
        self,
        stream: DataFrame,
        follow: bool = False,
        refresh_seconds: float | None = None,
        as_long_as: Callable[[], bool] = lambda: True,
    ) -> None:
        """Process all available data and stop, or ``follow`` the stream until stopped. Query errors propagate.

        Without ``follow``, batches run back to back unless ``refresh_seconds`` is set. With ``follow``, the
        query also stops once ``as_long_as`` returns false.
        """
        if follow:
            with self.running(), stopping(
                self.start(stream, refresh_seconds or REFRESH_SECONDS)
            ) as query:
                while not query.awaitTermination(REFRESH_SECONDS) and as_long_as():
                    continue
        elif refresh_seconds:
            with self.running(), stopping(self.start(stream, refresh_seconds)) as query:
                query.processAllAvailable()
        else:
            with self.running(), stopping(
                self._start(stream, availableNow=True)
            ) as query:
                query.awaitTermination()

    def replay(
        self, feed: DataFrame, batch_lines: int | None = None, min_batches: int = 2
    ) -> None:
        """Replay a stored feed in ``line_no`` order, one slice per batch, then stop. Query errors propagate."""
        self.consume(FeedReplay(feed, self.inbox_folder, batch_lines, min_batches))

    def consume(self, inbox: Inbox, follow: bool = False) -> None:
        """Process one delivery per batch until the inbox is drained, or ``follow`` the source until stopped."""
        with closing(inbox.deliveries()) as deliveries:
            if self.brings_own_rows() and inbox.is_unused():
                next(deliveries, None)
            with stopping(self.start(inbox.stream(), INBOX_POLL_SECONDS)) as query:
                query.processAllAvailable()
                while (
                    _drain_inbox(inbox, deliveries, query)
                    and follow
                    and not query.awaitTermination(REFRESH_SECONDS)
                ):
                    deliveries = inbox.deliveries()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.write_batch(batch_df, batch_id)

    def _start(self, stream: DataFrame, **trigger: object) -> StreamingQuery:
        self.before_start()
        writer = (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._on_batch)
        )
        with session_defaults(self.spark, self.settings):
            return (
                writer.option("checkpointLocation", str(self.folder / "checkpoint"))
                .trigger(**trigger)
                .start()
            )


class TableJob(StreamJob):
    """A job with one output ``table``, committed under the batch ID as the last step of each batch."""

    table: AppendTable | SnapshotTable | PartitionedTable

    def result(self) -> DataFrame:
        """Return the output as of the last completed batch."""
        return self.table.read()

    def before_start(self) -> None:
        if not self.has_checkpoint() and self.table.commits():
            raise RuntimeError(
                f"{self.folder} has output but no checkpoint; start again in a new folder"
            )

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.table.has(batch_id):
            self.write_batch(batch_df, batch_id)
        elif self.output_mode != "append":
            # The output is already committed, but the state store only advances if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()


def _drain_inbox(
    inbox: Inbox, deliveries: Generator[None], query: StreamingQuery
) -> bool:
    """Process pending deliveries. Return ``False`` if stopped externally, leaving deliveries for the next run."""
    with closing(deliveries):
        for batch_count, _ in enumerate(deliveries, 1):
            query.processAllAvailable()
            if not query.isActive:
                return False
            if batch_count % _CLEAR_EVERY_BATCHES == 0:
                inbox.clear_consumed()
    if query.isActive:
        inbox.clear_consumed()
    return True


@contextmanager
def stopping(query: StreamingQuery) -> Iterator[StreamingQuery]:
    try:
        yield query
    finally:
        query.stop()
