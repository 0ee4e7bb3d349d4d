"""Base job for stream-stream joins between order headers and lines."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailstream.functions.times import seconds
from retailstream.operators.versions import union_all
from retailstream.sinks.keyed import KeyedTable
from retailstream.streaming.job import JobContext, MicroBatch
from retailstream.streaming.waiting import BufferedStreamJob, BatchInput

OPPOSITE_SIDE = {"orders": "lines", "lines": "orders"}


class StreamJoinJob(BufferedStreamJob):
    """Base class for jobs that join the ``orders`` and ``lines`` inputs on ``order_id``.

    Rows are buffered for ``wait_seconds``, then evicted to a history table keyed by order, which is read only when a
    late row for that order arrives. No match is lost, however far out of order the data is.
    """

    def __init__(
        self,
        context: JobContext,
        name: str,
        orders: DataFrame,
        lines: DataFrame,
        wait_seconds: int,
    ):
        saved_wait_seconds = int(
            (context.progress / name / "wait_seconds").remember(str(wait_seconds))
        )
        if saved_wait_seconds != wait_seconds:
            raise ValueError(
                f"{name} was started with a wait of {saved_wait_seconds} seconds and must keep it"
            )
        streams = {"orders": orders.withColumnRenamed("id", "order_id"), "lines": lines}
        super().__init__(context, name, streams)
        self.wait_seconds = wait_seconds
        self._past = {
            label: KeyedTable(
                self.folder / f"past_{label}", stream.schema, ["order_id"]
            )
            for label, stream in streams.items()
        }

    def waits(self, inputs: Mapping[str, BatchInput], label: str) -> Column:
        """Return a predicate for rows of input ``label`` that can still match an on-time row from the other side."""
        return (
            F.col("arrived_at") + seconds(self.wait_seconds)
            >= inputs[OPPOSITE_SIDE[label]].complete_before
        )

    def put_away(self, label: str, evicted_rows: DataFrame, batch: MicroBatch) -> None:
        """Upsert evicted rows into the history table so that late rows can still match them."""
        batch.meanwhile(
            self._past[label].upsert,
            evicted_rows.where(F.col("order_id").isNotNull()),
            batch.number,
        )

    def earlier_rows(
        self, inputs: Mapping[str, BatchInput], label: str, batch: MicroBatch
    ) -> DataFrame:
        """Return an input's buffered rows, plus its evicted rows for orders that have a late row in this batch."""
        late_order_ids = [
            batch_input.late.select("order_id")
            for batch_input in inputs.values()
            if batch_input.late is not None
        ]
        if not late_order_ids:
            return inputs[label].held
        history = self._past[label].only_rows_for(
            union_all(late_order_ids), before=batch.number
        )
        return batch.land(inputs[label].held.unionByName(history).distinct())
