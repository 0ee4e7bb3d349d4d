"""Shared infrastructure for streaming jobs: storage locations, options, batch numbering and query lifecycle."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass
from typing import ClassVar, Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from retailstream.parallel import background
from retailstream.session import apply_defaults, settings_where_unset
from retailstream.sources.kafka import KafkaBroker
from retailstream.sources.topics import Broker, FolderBroker, Topic
from retailstream.storage import Folder, cached, resolve_folder, materialize

BATCHES_PER_SERIES = 10**10
_start_lock = threading.Lock()

BATCH_SETTINGS = {"spark.sql.inMemoryColumnarStorage.compressed": "false"}
"""Batches are cached briefly and their strings have high cardinality, so dictionary encoding isn't worth the cost."""


@dataclass(frozen=True)
class StreamOptions:
    """Runtime options for streaming jobs.

    ``until`` sets the run mode. With ``caught_up``, a job processes the available input and leaves pending rows
    buffered for its next run. With ``end``, it also flushes provisional results for those rows, assuming no more input;
    a later run revises them. With ``stopped``, it runs until stopped, triggering a batch every ``batch_seconds``.

    ``max_per_batch`` caps the number of feed files or Kafka messages per batch. Rows whose arrival time is out of order
    by more than ``max_disorder_seconds`` take a slower path, but are never dropped. If ``kafka_servers`` is set, feeds
    and topics use Kafka instead of folders. ``print_rows`` is the number of rows per batch to print to the console.
    """

    until: Literal["end", "caught_up", "stopped"] = "end"
    batch_seconds: float = 3
    max_per_batch: int | None = None
    max_disorder_seconds: int = 3
    kafka_servers: str | None = None
    print_rows: int = 0

    def __post_init__(self) -> None:
        if self.until not in ("end", "caught_up", "stopped"):
            raise ValueError(
                f"until must be end, caught_up or stopped, not {self.until!r}"
            )
        if self.max_disorder_seconds < 1:
            raise ValueError(
                "max_disorder_seconds must be at least 1, as rows of one instant can span batches"
            )


RUN_TO_END = StreamOptions()


class JobContext:
    """Holds the jobs' output location (``output``) and checkpoint location (``progress``, by default under ``output``)."""

    def __init__(
        self,
        spark: SparkSession,
        output: str | None = None,
        progress: str | None = None,
        options: StreamOptions = RUN_TO_END,
    ):
        if progress and not output:
            raise ValueError(
                "saved progress is of no use without the output it belongs to"
            )
        self.spark = apply_defaults(spark)
        self.options = options
        self.output = resolve_folder(spark, output, "streams")
        self.progress = (
            Folder(spark, progress) if progress else self.output / "progress"
        )
        self.broker: Broker = (
            KafkaBroker(spark, options.kafka_servers, options.max_per_batch)
            if options.kafka_servers
            else FolderBroker(self.output / "topics", options.max_per_batch)
        )


class MicroBatch:
    """Holds a micro-batch's rows, batch number and batch-scoped intermediate results.

    ``meanwhile(write, *args)`` runs a write in the background, so nothing else in the batch may depend on it. The batch
    completes only after all background writes have finished.
    """

    def __init__(
        self,
        rows: DataFrame,
        number: int,
        scratch_root: Folder,
        exit_stack: ExitStack,
        run_in_background: Callable,
    ):
        self.rows = rows
        self.number = number
        self.meanwhile = run_in_background
        self._scratch_in = scratch_root
        self._cleanup = exit_stack

    def keep(self, df: DataFrame) -> DataFrame:
        """Cache a DataFrame for the duration of the batch so multiple outputs can reuse it."""
        return self._cleanup.enter_context(cached(df))

    def land(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame to scratch storage, truncating its lineage and giving the optimizer size statistics."""
        return materialize(df, self._cleanup.enter_context(self._scratch_in.scratch()))


class StreamJob(ABC):
    """Base class for jobs that process a stream in micro-batches.

    Spark commits a batch once ``process`` returns, and replays it otherwise. All sinks are idempotent: they record the
    batch number and skip batches already written, which gives exactly-once semantics.
    """

    knows_what_it_has_read: ClassVar[bool] = False
    """Whether the output stays correct if the input is replayed from the beginning after a completed batch."""

    def __init__(self, context: JobContext, name: str, stream: DataFrame):
        self.context = context
        self.spark = context.spark
        self.name = name
        self.folder = context.output / name
        self.settings = dict(BATCH_SETTINGS)
        self.query: StreamingQuery | None = None
        self._stream = stream

    @abstractmethod
    def process(self, batch: MicroBatch) -> None:
        """Process one micro-batch and write all of its outputs."""

    def run(self) -> None:
        """Run the job in the mode set by ``StreamOptions.until``."""
        options = self.context.options
        if options.until == "stopped":
            self._run_query(options.batch_seconds)
        else:
            self.catch_up()

    def catch_up(self) -> None:
        """Process all currently available input, then stop."""
        self._run_query(None)

    def start(self, batch_seconds: float | None = None) -> StreamingQuery:
        """Start the query from its checkpoint or the earliest offsets. Without a trigger interval, stop once caught up."""
        progress_dir = self.context.progress / self.name
        first_batch_number = self._series() * BATCHES_PER_SERIES + 1

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if self.context.options.print_rows:
                print(f"{self.name}, batch {first_batch_number + batch_id}")
                batch_df.show(self.context.options.print_rows, truncate=False)
            with ExitStack() as exit_stack, background(self.spark) as run_in_background:
                self.process(
                    MicroBatch(
                        batch_df,
                        first_batch_number + batch_id,
                        progress_dir,
                        exit_stack,
                        run_in_background,
                    )
                )

        writer = self._stream.writeStream.foreachBatch(process_batch)
        writer = writer.option("checkpointLocation", (progress_dir / "checkpoint").path)
        if batch_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{round(batch_seconds * 1000)} milliseconds"
            )
        with _start_lock, settings_where_unset(self.spark, self.settings):
            self.query = writer.start()
        return self.query

    def stop(self) -> None:
        if self.query:
            self.query.stop()

    def publish(
        self,
        df: DataFrame,
        topic: Topic,
        batch: MicroBatch,
        route: Column | None = None,
    ) -> None:
        self.context.broker.publish(df, topic, self.name, batch.number, route)

    def _run_query(self, batch_seconds: float | None) -> None:
        query = self.start(batch_seconds)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _series(self) -> int:
        """Return the checkpoint generation, which keeps batch numbers increasing when a new checkpoint resets Spark's ids."""
        generations_dir = self.folder / "_series"
        checkpoint_marker = self.context.progress / self.name / "checkpoint" / "series"
        if (
            generations_dir.names()
            and not checkpoint_marker.names()
            and not self.knows_what_it_has_read
        ):
            raise ValueError(
                f"{self.folder.path} was written with other progress; reading again would double it"
            )
        generation = checkpoint_marker.remember(str(len(generations_dir.names())))
        (generations_dir / generation).create()
        return int(generation)
