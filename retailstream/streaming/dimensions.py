"""Streaming jobs that load and update the dimension tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstream.defaults import AS_OF
from retailstream.operators.versions import union_all
from retailstream.schemas import DIMENSIONS, PARENT_NAMES_SCHEMA, get_primary_key
from retailstream.sinks.dimensions import DimensionStore, validate_dimension_names
from retailstream.sources.feeds import read_feed
from retailstream.streaming.job import (
    RUN_TO_END,
    JobContext,
    MicroBatch,
    StreamJob,
    StreamOptions,
)

DIMENSION_JOB = "dimensions"

# The column used as the display label for each dimension's records.
LABEL_COLUMNS = {
    "user_info": "user_level",
    "sku_info": "sku_name",
    "spu_info": "spu_name",
    "base_trademark": "tm_name",
    "base_category3": "name",
    "base_province": "name",
}


class DimensionLoader(StreamJob):
    """Reads any number of dimension topics as one stream and upserts each into its own table.

    Each topic is a separate streaming source, so the checkpoint tracks its offsets independently.
    """

    knows_what_it_has_read = True

    def __init__(
        self,
        context: JobContext,
        name: str,
        topics: Mapping[str, DataFrame],
        as_of: str = AS_OF,
    ):
        validate_dimension_names(topics)
        self._columns = {table: stream.columns for table, stream in topics.items()}
        combined_stream = union_all(
            stream.withColumn("dim_table", F.lit(table))
            for table, stream in topics.items()
        )
        super().__init__(context, name, combined_stream)
        self.store = DimensionStore(self.folder, as_of)

    def process(self, batch: MicroBatch) -> None:
        records = batch.keep(batch.rows)
        changed_tables = [
            table for (table,) in records.select("dim_table").distinct().collect()
        ]
        self.store.load(
            {
                table: records.where(F.col("dim_table") == table).select(
                    *self._columns[table]
                )
                for table in changed_tables
            },
            batch.number,
        )


def to_labelled_records(
    records: DataFrame, table: str, *extra_columns: str
) -> DataFrame:
    """Project a dimension to a common schema: ``dim_table``, ``id``, ``seq`` and ``label``, plus ``extra_columns``."""
    key = F.col(get_primary_key(table)).alias("id")
    label = F.col(LABEL_COLUMNS[table]).alias("label")
    return records.select(
        F.lit(table).alias("dim_table"), key, "seq", label, *extra_columns
    )


def preload_dimensions(
    context: JobContext, data_dir: str, tables: Sequence[str], as_of: str = AS_OF
) -> DimensionStore:
    """Load a one-time snapshot of the given dimension feeds for a fact job that runs without a ``DimensionLoader``."""
    store = DimensionStore(context.output / "preloaded_dimensions", as_of)
    return store.load(
        {table: read_feed(context.spark, data_dir, table) for table in tables}
    )


def load_all_dimensions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
    options: StreamOptions = RUN_TO_END,
    as_of: str = AS_OF,
) -> DataFrame:
    """Load the six dimension feeds in one job; return each stored record's version, label and, for SKUs, parent names."""
    store = _load(
        JobContext(spark, output, progress, options),
        DIMENSION_JOB,
        data_dir,
        DIMENSIONS,
        as_of,
    )

    def read_labelled_records(table: str) -> DataFrame:
        parent_columns = PARENT_NAMES_SCHEMA.names if table == "sku_info" else []
        return to_labelled_records(store.read(table), table, *parent_columns)

    records = union_all(map(read_labelled_records, DIMENSIONS))
    return records.select(
        "dim_table", "id", "seq", "label", "spu_name", "category3_name", "tm_name"
    )


def load_users(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
    options: StreamOptions = RUN_TO_END,
    as_of: str = AS_OF,
) -> DataFrame:
    """Update and return the user dimension, with each user's gender name and age group on the ``as_of`` date."""
    store = _load(
        JobContext(spark, output, progress, options),
        "users",
        data_dir,
        ["user_info"],
        as_of,
    )
    return store.read("user_info").select(
        "id", "user_level", "birthday", "gender", "age_group", "gender_name"
    )


def load_provinces(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
    options: StreamOptions = RUN_TO_END,
) -> DataFrame:
    """Update and return the province dimension."""
    store = _load(
        JobContext(spark, output, progress, options),
        "provinces",
        data_dir,
        ["base_province"],
    )
    return store.read("base_province").select(
        "id", "name", "area_code", "iso_code", "seq"
    )


def _load(
    context: JobContext,
    name: str,
    data_dir: str,
    tables: Sequence[str],
    as_of: str = AS_OF,
) -> DimensionStore:
    loader = DimensionLoader(
        context,
        name,
        {table: context.broker.feed(data_dir, table) for table in tables},
        as_of,
    )
    loader.run()
    return loader.store
