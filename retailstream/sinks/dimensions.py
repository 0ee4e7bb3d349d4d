"""Stored dimension tables used to enrich facts."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstream.defaults import AS_OF
from retailstream.operators.dimensions import (
    SKU_PARENTS,
    with_parent_names,
    with_user_demographics,
)
from retailstream.operators.joins import join_dimension
from retailstream.operators.versions import last_per_key, union_all
from retailstream.parallel import background
from retailstream.schemas import (
    CDC_SCHEMAS,
    DIMENSIONS,
    LONG,
    ORIGIN_SCHEMA,
    PARENT_NAMES_SCHEMA,
    USER_DEMOGRAPHICS_SCHEMA,
    get_primary_key,
    record,
)
from retailstream.sinks.keyed import KeyedTable
from retailstream.storage import Folder, materialize

DERIVED_SCHEMAS = {
    "user_info": USER_DEMOGRAPHICS_SCHEMA,
    "sku_info": PARENT_NAMES_SCHEMA,
}


def validate_dimension_names(names: Iterable[str]) -> None:
    if unknown_names := set(names) - set(DIMENSIONS):
        raise ValueError(f"unknown dimension topics: {sorted(map(str, unknown_names))}")


class DimensionStore:
    """Stores each dimension in a keyed table.

    The last delivered version of a record replaces the entire row. Records are never deleted.
    """

    def __init__(self, folder: Folder, as_of: str = AS_OF):
        self._spark = folder.spark
        self._as_of = as_of
        self.tables = {name: self._table(folder, name) for name in DIMENSIONS}

    def load(
        self, changes: Mapping[str, DataFrame], batch: int | None = None
    ) -> "DimensionStore":
        """Upsert each table's changes under the ID ``batch``, which defaults to the next batch ID."""
        validate_dimension_names(changes)
        if batch is None:
            batch = max(table.next_batch() for table in self.tables.values())
        with background(self._spark) as submit:
            for name in changes.keys() - {"sku_info"}:
                changes_df = (
                    with_user_demographics(changes[name], self._as_of)
                    if name == "user_info"
                    else changes[name]
                )
                submit(self._upsert, name, changes_df, batch)
        with self.tables["sku_info"].folder.scratch() as scratch_dir:
            if affected_sku_dfs := self._skus_to_name(changes, batch, scratch_dir):
                skus_df = union_all(affected_sku_dfs)
                parent_dfs = {
                    name: self.rows_for(name, skus_df, parent.sku_column)
                    for name, parent in SKU_PARENTS.items()
                }
                self._upsert("sku_info", with_parent_names(skus_df, parent_dfs), batch)
        return self

    def read(self, name: str) -> DataFrame:
        return self.tables[name].read()

    def rows_for(self, name: str, facts_df: DataFrame, foreign_key: str) -> DataFrame:
        """Return a superset of the dimension rows referenced by ``foreign_key`` in ``facts_df``."""
        return self.tables[name].rows_for(
            facts_df.select(F.col(foreign_key).alias(get_primary_key(name)))
        )

    def _skus_to_name(
        self, changes: Mapping[str, DataFrame], batch: int, scratch_dir: Folder
    ) -> list[DataFrame]:
        """Return the changed SKUs, plus the stored SKUs whose product, category or trademark changed."""
        sku_dfs = [changes["sku_info"]] if "sku_info" in changes else []
        changed_parents = sorted(SKU_PARENTS.keys() & changes.keys())
        if not changed_parents or self.tables["sku_info"].is_empty(before=batch):
            return sku_dfs
        # Find candidates with one column-pruned scan of all stored versions, then fetch full rows only for those.
        candidates_df = self.tables["sku_info"].changes(before=batch)
        for name in changed_parents:
            join_key = SKU_PARENTS[name].sku_column
            changed_keys_df = (
                changes[name]
                .select(
                    F.col(get_primary_key(name)).alias(join_key),
                    F.lit(True).alias(name),
                )
                .distinct()
            )
            candidates_df = join_dimension(
                candidates_df,
                changed_keys_df,
                join_key,
                "left",
                dimension_rows=changes[name].count(),
            )
        sku_ids_df = materialize(
            candidates_df.where(F.coalesce(*changed_parents)).select("id"), scratch_dir
        )
        return [
            *sku_dfs,
            self.tables["sku_info"]
            .only_rows_for(sku_ids_df, before=batch)
            .drop(*PARENT_NAMES_SCHEMA.names),
        ]

    def _upsert(self, name: str, df: DataFrame, batch: int) -> None:
        self.tables[name].upsert(df.withColumn("loaded_in", F.lit(batch)), batch)

    @staticmethod
    def _table(folder: Folder, name: str) -> KeyedTable:
        schema = record(
            ORIGIN_SCHEMA,
            CDC_SCHEMAS[name],
            DERIVED_SCHEMAS.get(name, record()),
            loaded_in=LONG,
        )
        # The same SKU version is rewritten when a parent name changes; loaded_in resolves the tie to the later load.
        key = get_primary_key(name)
        order_columns = ["seq", "element_no", "loaded_in"]
        return KeyedTable(
            folder / name,
            schema,
            [key],
            lambda df: last_per_key(df, key, order=order_columns),
        )
