"""Dimension tables in a SQL database, and the consumer offsets of the CDC feed applied to them."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType

from retailstream.defaults import AS_OF
from retailstream.operators.dimensions import (
    SKU_PARENTS,
    with_parent_names,
    with_user_demographics,
)
from retailstream.operators.versions import last_per_key, union_all
from retailstream.schemas import (
    CDC_SCHEMAS,
    CDC_PRICE,
    DIMENSIONS,
    ORIGIN_SCHEMA,
    conform_to_schema,
    get_primary_key,
    empty_dataframe,
    record,
)
from retailstream.sinks.dimensions import DERIVED_SCHEMAS, validate_dimension_names
from retailstream.sources.database import AnyDatabase
from retailstream.sources.sql import sql_literal
from retailstream.sources.topics import Offsets

STORED_PRICE = DecimalType(31, 11)
"""Some databases limit decimal precision to 31 digits."""

OFFSET_TABLE = "CONSUMER_OFFSETS"
OFFSET_COLUMNS = """
    GROUP_ID VARCHAR(255) NOT NULL, TOPIC VARCHAR(255) NOT NULL, PARTITION_ID BIGINT NOT NULL,
    PARTITION_OFFSET BIGINT NOT NULL, PRIMARY KEY (GROUP_ID, TOPIC, PARTITION_ID)
"""


class DimensionDatabase:
    """Stores each dimension in a table of the same name, created if missing. Records are never deleted.

    The last delivered version of a record replaces the entire row, regardless of load order or repeated loads.
    """

    def __init__(self, spark: SparkSession, database: AnyDatabase, as_of: str = AS_OF):
        self._database = database
        self._as_of = as_of
        for name in DIMENSIONS:
            if not database.has_table(name.upper()):
                foreign_keys = (
                    [parent.sku_column for parent in SKU_PARENTS.values()]
                    if name == "sku_info"
                    else []
                )
                database.create(
                    name.upper(),
                    empty_dataframe(spark, _stored_schema(name)),
                    get_primary_key(name),
                    foreign_keys,
                )

    def load(self, changes: Mapping[str, DataFrame]) -> None:
        """Upsert each table's changes and refresh the denormalized parent names on affected SKUs."""
        validate_dimension_names(changes)
        for name in sorted(changes.keys() - {"sku_info"}):
            self._upsert(
                name,
                (
                    with_user_demographics(changes[name], self._as_of)
                    if name == "user_info"
                    else changes[name]
                ),
            )
        affected_sku_dfs = [
            self._skus_of(name, changes[name])
            for name in SKU_PARENTS
            if name in changes
        ]
        if "sku_info" in changes:
            affected_sku_dfs.append(changes["sku_info"])
        if affected_sku_dfs:
            skus_df = union_all(
                conform_to_schema(df, record(ORIGIN_SCHEMA, CDC_SCHEMAS["sku_info"]))
                for df in affected_sku_dfs
            )
            parent_dfs = {name: self._parents_of(skus_df, name) for name in SKU_PARENTS}
            self._upsert("sku_info", with_parent_names(skus_df, parent_dfs))

    def read(self, name: str) -> DataFrame:
        return self._database.read_table(name.upper(), split_by=get_primary_key(name))

    def _skus_of(self, name: str, parent_df: DataFrame) -> DataFrame:
        keys_df = parent_df.select(
            F.col(get_primary_key(name)).alias(SKU_PARENTS[name].sku_column)
        )
        return self._database.rows_for("SKU_INFO", keys_df)

    def _parents_of(self, skus_df: DataFrame, name: str) -> DataFrame:
        keys_df = skus_df.select(
            F.col(SKU_PARENTS[name].sku_column).alias(get_primary_key(name))
        )
        return self._database.rows_for(name.upper(), keys_df)

    def _upsert(self, name: str, versions_df: DataFrame) -> None:
        latest_df = conform_to_schema(
            last_per_key(versions_df, get_primary_key(name)), _stored_schema(name)
        )
        self._database.upsert(
            latest_df,
            name.upper(),
            get_primary_key(name),
            version=["seq", "element_no"],
        )


class ConsumerOffsetStore:
    """Stores a consumer group's next offset for each topic partition in a database table."""

    def __init__(self, database: AnyDatabase, group: str):
        self._database = database
        self.group = group
        if not database.has_table(OFFSET_TABLE):
            database.execute(f"CREATE TABLE {OFFSET_TABLE} ({OFFSET_COLUMNS})")

    def read(self) -> Offsets:
        query = f"SELECT TOPIC, PARTITION_ID, PARTITION_OFFSET FROM {OFFSET_TABLE} WHERE GROUP_ID = {{group}}"
        offset_rows = self._database.read_query(query, group=self.group).collect()
        return {(topic, partition): offset for topic, partition, offset in offset_rows}

    def advance(self, offsets: Offsets) -> None:
        """Commit ``offsets`` in a single transaction. Stored offsets never decrease."""
        merged_offsets = dict(self.read())
        for partition, offset in offsets.items():
            merged_offsets[partition] = max(
                offset, merged_offsets.get(partition, offset)
            )
        sql_rows = (
            ", ".join(map(sql_literal, (self.group, *partition, offset)))
            for partition, offset in merged_offsets.items()
        )
        self._database.execute(
            f"DELETE FROM {OFFSET_TABLE} WHERE GROUP_ID = {sql_literal(self.group)}",
            *(f"INSERT INTO {OFFSET_TABLE} VALUES ({row})" for row in sql_rows),
        )


def _stored_schema(name: str) -> StructType:
    source_fields = {
        field.name: STORED_PRICE if field.dataType == CDC_PRICE else field.dataType
        for field in CDC_SCHEMAS[name]
    }
    return record(
        ORIGIN_SCHEMA, record(**source_fields), DERIVED_SCHEMAS.get(name, record())
    )
