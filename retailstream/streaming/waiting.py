"""Jobs that buffer rows until an arrival-time watermark allows them to be finalized.

Time is taken from the input's ``arrived_at`` column, so a replay produces the same results as the live run. A *tick*
advances the watermark while the input is idle. The watermark only limits buffering; it never drops a row. A row behind
the watermark is *late*: the job then reloads the relevant archived rows and revises its earlier output.
"""

import threading
import time
import uuid
from abc import abstractmethod
from collections.abc import Mapping
from datetime import datetime, timedelta
from typing import ClassVar, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from retailstream.functions.times import timestamp_literal
from retailstream.operators.versions import union_all
from retailstream.schemas import (
    TEXT,
    TIMESTAMP,
    conform_to_schema,
    empty_dataframe,
    record,
)
from retailstream.sinks.folders import write_once
from retailstream.storage import Folder
from retailstream.streaming.job import JobContext, MicroBatch, StreamJob

MIN_TIMESTAMP = datetime(2, 1, 1)
SIGNAL_SCHEMA = record(input=TEXT, arrived_at=TIMESTAMP)
TICK, FLUSH = "_tick", "_flush"


class BatchInput(NamedTuple):
    """One input of a ``BufferedStreamJob`` for a single micro-batch.

    ``complete_before`` is the current watermark and ``was_complete_before`` is the previous batch's. ``late`` contains
    the ``new`` rows that are behind the previous watermark, or is None if there are none.
    """

    new: DataFrame
    held: DataFrame
    late: DataFrame | None
    complete_before: Column
    was_complete_before: Column


class BufferedStreamJob(StreamJob):
    """A job that processes rows with batch operators and buffers pending rows in a table for the next batch.

    Keyed streaming state would send all rows for a key to one task and load an entire backlog into state. This job
    uses ordinary joins and aggregations, which distribute hot keys, and stores only rows still pending after a batch.
    """

    shares_clock: ClassVar[bool] = True
    """Whether all inputs share a watermark that any of them can advance, so an idle input cannot block progress."""

    def __init__(self, context: JobContext, name: str, inputs: Mapping[str, DataFrame]):
        self._columns = {label: stream.columns for label, stream in inputs.items()}
        self._signals = (context.progress / name / "signals").create()
        self._held_by_this_run: list[Folder] = []
        self._idle_since: float | None = None
        signal_reader = context.spark.readStream.schema(SIGNAL_SCHEMA).option(
            "recursiveFileLookup", True
        )
        super().__init__(
            context,
            name,
            union_all(
                [*_with_input_labels(inputs), signal_reader.parquet(self._signals.path)]
            ),
        )

    @abstractmethod
    def decide(
        self, batch: MicroBatch, inputs: Mapping[str, BatchInput], flush: bool
    ) -> Mapping[str, DataFrame]:
        """Write the results that are ready, and return the rows to buffer for each input.

        If ``flush`` is true, also write results for the buffered rows as if the input had ended.
        """

    def tick(self, timestamp: str) -> None:
        """Advance the watermark to ``timestamp``."""
        self._signal(TICK, timestamp)

    def flush(self) -> None:
        """Signal the next batch to emit all pending results. Rows stay buffered, so more input may still follow."""
        self._signal(FLUSH, str(MIN_TIMESTAMP))

    def run(self) -> None:
        options = self.context.options
        if options.until == "end":
            # Without a batch size limit, the backlog and flush signal share a batch. With one, drain the backlog first.
            if options.max_per_batch:
                self.catch_up()
            self.flush()
        super().run()

    def start(self, batch_seconds: float | None = None) -> StreamingQuery:
        self._idle_since = time.monotonic()
        query = super().start(batch_seconds)
        if self.context.options.until == "stopped":
            threading.Thread(
                target=self._tick_while_idle, args=[query], daemon=True
            ).start()
        return query

    def held(self, before: int | None = None) -> DataFrame:
        """Return the buffered rows, labelled by ``input``. Rows with a null ``seq`` are per-input progress markers."""
        batch_ids = [
            int(name)
            for name in (self.folder / "held").names()
            if before is None or int(name) < before
        ]
        if not batch_ids:
            return empty_dataframe(self.spark, self._stream.schema)
        return self.spark.read.schema(self._stream.schema).parquet(
            (self.folder / "held" / str(max(batch_ids))).path
        )

    def process(self, batch: MicroBatch) -> None:
        self._idle_since = None
        new_df = batch.keep(batch.rows)
        buffered_df = self.held(before=batch.number)
        arrived_at = F.col("arrived_at")
        combined_df = union_all(
            [
                new_df.withColumn("new_at", arrived_at),
                buffered_df.withColumn("old_at", arrived_at),
            ]
        )
        bounds = (
            combined_df.groupBy("input")
            .agg(F.min("new_at"), F.max("old_at"), F.max(arrived_at))
            .collect()
        )
        min_new_times, prev_max_times, max_times = (
            {row[0]: row[i] for row in bounds if row[i]} for i in (1, 2, 3)
        )

        def build_input(label: str) -> BatchInput:
            is_data_row = (F.col("input") == label) & F.col("seq").isNotNull()
            new, buffered = (
                df.where(is_data_row).select(*self._columns[label])
                for df in (new_df, buffered_df)
            )
            watermark = self._complete_before(max_times, label)
            prev_watermark = self._complete_before(prev_max_times, label)
            has_late_rows = min_new_times.get(label, prev_watermark) < prev_watermark
            late = (
                new.where(arrived_at < timestamp_literal(str(prev_watermark)))
                if has_late_rows
                else None
            )
            return BatchInput(
                new,
                buffered,
                late,
                timestamp_literal(str(watermark)),
                timestamp_literal(str(prev_watermark)),
            )

        pending = self.decide(
            batch,
            {label: build_input(label) for label in self._columns},
            FLUSH in min_new_times,
        )
        progress_markers = [
            self._note(label, str(max_time))
            for label, max_time in max_times.items()
            if label != FLUSH
        ]
        self._hold(union_all([*_with_input_labels(pending), *progress_markers]), batch)
        self._idle_since = time.monotonic()

    def _complete_before(
        self, max_times: Mapping[str, datetime], label: str
    ) -> datetime:
        max_time = max(
            max_times.get(name, MIN_TIMESTAMP)
            for name in (self._columns if self.shares_clock else [label])
        )
        return max(
            max_time - timedelta(seconds=self.context.options.max_disorder_seconds),
            max_times.get(TICK, MIN_TIMESTAMP),
        )

    def _tick_while_idle(self, query: StreamingQuery) -> None:
        """Advance the watermark using elapsed wall-clock time when rows are buffered and the input is idle."""
        options = self.context.options
        handled_idle_since = None
        while query.isActive:
            idle_since = self._idle_since
            if (
                idle_since not in (None, handled_idle_since)
                and time.monotonic() - idle_since > options.max_disorder_seconds
            ):
                buffered_count, max_time = (
                    self.held().agg(F.count("seq"), F.max("arrived_at")).first()
                )
                if buffered_count:
                    self.tick(
                        str(max_time + timedelta(seconds=time.monotonic() - idle_since))
                    )
                handled_idle_since = idle_since
            time.sleep(options.batch_seconds)

    def _signal(self, label: str, timestamp: str) -> None:
        write_once(self._note(label, timestamp), self._signals, uuid.uuid4().hex)

    def _note(self, label: str, timestamp: str) -> DataFrame:
        return (
            self.spark.range(1, numPartitions=1)
            .select(F.lit(label), timestamp_literal(timestamp))
            .toDF(*SIGNAL_SCHEMA.names)
        )

    def _hold(self, df: DataFrame, batch: MicroBatch) -> None:
        folder = self.folder / "held"
        if write_once(
            conform_to_schema(df, self._stream.schema).hint("rebalance"),
            folder,
            str(batch.number),
        ):
            self._held_by_this_run.append(folder / str(batch.number))
        # Replaying this batch requires the previous batch's buffer; older snapshots can be deleted.
        while len(self._held_by_this_run) > 2:
            self._held_by_this_run.pop(0).remove()


def _with_input_labels(inputs: Mapping[str, DataFrame]) -> list[DataFrame]:
    return [df.withColumn("input", F.lit(label)) for label, df in inputs.items()]
