"""Side outputs and state tables that jobs maintain alongside their main output."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from retailstream.operators.versions import first_per_key, last_per_key
from retailstream.schemas import LONG, QUARANTINE_SCHEMA, conform_to_schema, record
from retailstream.sinks.folders import write_once
from retailstream.sinks.keyed import KeyedTable
from retailstream.storage import Folder
from retailstream.streaming.job import MicroBatch


class SideOutput:
    """An append-only Parquet table with one folder per batch."""

    def __init__(self, folder: Folder, schema: StructType):
        self._folder = folder
        self._schema = schema

    def append(self, df: DataFrame, batch: MicroBatch) -> None:
        write_once(
            conform_to_schema(df, self._schema), self._folder, f"batch-{batch.number}"
        )

    def read(self) -> DataFrame:
        reader = self._folder.spark.read.schema(self._schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(self._folder.create().path)


class Quarantine(SideOutput):
    """A dead-letter table that stores invalid records with their raw text and rejection reason."""

    def __init__(self, job_folder: Folder):
        super().__init__(job_folder / "quarantine", QUARANTINE_SCHEMA)

    def reject(
        self, df: DataFrame, raw_column: str, reason: Column, batch: MicroBatch
    ) -> None:
        self.append(df.withColumns({"raw": F.col(raw_column), "reason": reason}), batch)


class UpsertOutput(KeyedTable):
    """An output table with one row per ``key``. Later batches overwrite earlier rows with the same key."""

    def __init__(self, folder: Folder, schema: StructType, key: Sequence[str]):
        super().__init__(
            folder,
            record(schema, batch=LONG),
            key,
            lambda df: last_per_key(df, *key, order=["batch"]),
        )

    def write(self, df: DataFrame, batch: MicroBatch) -> None:
        self.upsert(df.withColumn("batch", F.lit(batch.number)), batch.number)

    def read(self, before: int | None = None) -> DataFrame:
        return super().read(before).drop("batch")


class SeenIds:
    """Tracks every id a job has processed, to deduplicate redeliveries however late they arrive.

    ``dropDuplicates`` would keep an arbitrary delivery within a batch, and redeliveries can differ from the first.
    """

    def __init__(self, folder: Folder, *columns: str):
        self._key = columns or ("id",)
        self._table = KeyedTable(
            folder, record(**dict.fromkeys(self._key, LONG)), self._key
        )

    def unseen(self, df: DataFrame, batch: MicroBatch) -> DataFrame:
        """Return the rows of ``df`` whose id was not recorded by an earlier batch."""
        return self._table.absent(df, before=batch.number)

    def add(self, df: DataFrame, batch: MicroBatch) -> None:
        """Mark the ids in ``df`` as seen for subsequent batches. The ids must be unique and previously unseen."""
        batch.meanwhile(self._table.upsert, df, batch.number)

    def first_deliveries(self, df: DataFrame, batch: MicroBatch) -> DataFrame:
        """Return the first delivery of each unseen id, and mark those ids as seen for subsequent batches."""
        new_rows = batch.land(first_per_key(self.unseen(df, batch), *self._key))
        self.add(new_rows, batch)
        return new_rows

    def not_seen_before(
        self, materialized_df: DataFrame, batch: MicroBatch
    ) -> DataFrame:
        """Like ``first_deliveries``, for input that is already materialized with one row per id."""
        if not self._table.is_empty(before=batch.number):
            materialized_df = batch.land(self.unseen(materialized_df, batch))
        self.add(materialized_df, batch)
        return materialized_df
