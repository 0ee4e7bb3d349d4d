"""An embedded SQLite database shared across processes. Each task opens its own connection to the file."""

import datetime
import sqlite3
import sys
from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing, contextmanager
from decimal import Decimal
from functools import partial
from itertools import batched, pairwise
from urllib.parse import quote

from pyspark import RDD, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DecimalType,
    DoubleType,
    StructField,
    StructType,
)

from retailstream.schemas import LONG, TEXT, conform_to_schema, record
from retailstream.sources.sql import (
    READ_PARALLELISM,
    ROWS_PER_WRITE,
    WRITE_PARALLELISM,
    sql_literal,
)
from retailstream.storage import materialize

# Pickle this module by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROWS_PER_COMMIT = 10_000
LOCK_TIMEOUT_SECONDS = 24 * 60 * 60

SQLITE_TO_SPARK_TYPES = {
    "INTEGER": LONG,
    "REAL": DoubleType(),
    "TEXT": TEXT,
    "BLOB": BinaryType(),
}
SPARK_TO_SQLITE_TYPES = {
    **dict.fromkeys(("boolean", "byte", "short", "integer", "long"), "INTEGER"),
    **dict.fromkeys(("float", "double"), "REAL"),
    # Store decimals as text, since REAL preserves only 15 significant digits.
    **dict.fromkeys(("string", "decimal", "date", "timestamp_ntz"), "TEXT"),
    "binary": "BLOB",
}


class SqliteDatabase:
    """Client for the SQLite file at ``path``. The driver and all executors need access, with working file locks.

    Reads are concurrent and write transactions are serialized. A write spans multiple transactions, so it is not
    atomic, but each part is idempotent. Column names are uppercase in the database and lowercase in Spark.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        sqlite3.connect(path).close()

    def read_table(
        self, table: str, split_by: str | None = None, readers: int = READ_PARALLELISM
    ) -> DataFrame:
        """Read a table. Any ``split_by`` value partitions it by rowid across ``readers`` tasks, avoiding key skew."""
        if not split_by:
            return self._read(table)
        with _connection(self._path) as connection:
            (max_rowid,) = connection.execute(
                f"SELECT COALESCE(MAX(rowid), 0) FROM {table}"
            ).fetchone()
        bounds = [
            -(2**63),
            *sorted({max_rowid * i // readers + 1 for i in range(1, readers)}),
            2**63,
        ]
        ranges = [(start, end - 1) for start, end in pairwise(bounds)]
        return self._read(
            table,
            "rowid BETWEEN ? AND ?",
            self._spark.sparkContext.parallelize(ranges, len(ranges)),
        )

    def read_query(self, sql: str, **parameters: object) -> DataFrame:
        """Run a query, replacing each ``{name}`` placeholder with the matching parameter."""
        query = sql.format(
            **{name: _literal(value) for name, value in parameters.items()}
        )
        return self._read(f"({query})")

    def rows_for(
        self, table: str, keys_df: DataFrame, readers: int = READ_PARALLELISM
    ) -> DataFrame:
        """Fetch only the rows of ``table`` that match ``keys_df``, whose one column is named after the key column."""
        (key,) = keys_df.columns
        distinct_keys_df = (
            keys_df.dropna()
            .distinct()
            .repartition(readers, key)
            .sortWithinPartitions(key)
        )
        return materialize(
            self._read(table, f"{_column(key)} = ?", distinct_keys_df.rdd)
        )

    def append(
        self,
        rows: DataFrame,
        table: str,
        key: str,
        rows_per_write: int = ROWS_PER_WRITE,
        writers: int = WRITE_PARALLELISM,
    ) -> None:
        """Append the ``rows`` whose ``key`` is not in the table, creating it with a unique key index if needed."""
        if not self.has_table(table):
            self.create(table, rows, key)
        self._write(rows, table, key, "NOTHING", rows_per_write, writers)

    def upsert(
        self, rows: DataFrame, table: str, key: str, version: Sequence[str] = ()
    ) -> None:
        """Upsert ``rows``, which must be unique on ``key``, into the table.

        An existing row is kept if its ``version`` columns are newer than those of the incoming row.
        """
        if not self.has_table(table):
            self.create(table, rows, key)
        columns = map(_column, self._schema(table).names)
        update_clause = "UPDATE SET " + ", ".join(
            f"{column} = excluded.{column}" for column in columns
        )
        if version:
            existing, incoming = (
                ", ".join(f"{alias}.{_column(name)}" for name in version)
                for alias in (table, "excluded")
            )
            update_clause += f" WHERE (({existing}) > ({incoming})) IS NOT TRUE"
        self._write(rows, table, key, update_clause)

    def execute(self, *statements: str) -> None:
        """Run ``statements`` in a single transaction."""
        with _connection(self._path) as connection, _transaction(connection):
            for statement in statements:
                connection.execute(statement)

    def create(
        self,
        table: str,
        template_df: DataFrame,
        key: str,
        index_columns: Sequence[str] = (),
    ) -> None:
        """Create an empty table with ``template_df``'s schema, indexed on ``key`` (unique) and each index column."""
        self.execute(
            f"CREATE TABLE {table} ({', '.join(map(_column_definition, template_df.schema))})",
            f"CREATE UNIQUE INDEX {table}_KEY ON {table} ({_column(key)})",
            *(
                f"CREATE INDEX {table}_{name.upper()} ON {table} ({_column(name)})"
                for name in index_columns
            ),
        )

    def has_table(self, table: str) -> bool:
        with _connection(self._path) as connection:
            return bool(
                connection.execute(
                    "SELECT name FROM pragma_table_info(?)", [table]
                ).fetchall()
            )

    def _read(
        self, source: str, condition: str = "TRUE", parameters: RDD | None = None
    ) -> DataFrame:
        """Query a table or parenthesized subquery, filtered by ``condition``, once per tuple in ``parameters``."""
        if parameters is None:
            parameters = self._spark.sparkContext.parallelize([()], 1)
        schema = self._schema(source)
        select_list = ", ".join(
            f"CAST({_column(field.name)} AS {_storage_class(field)})"
            for field in schema
        )
        fetch = partial(
            _fetch_rows,
            self._path,
            f"SELECT {select_list} FROM {source} WHERE {condition}",
        )
        rows = self._spark.createDataFrame(
            parameters.mapPartitions(fetch),
            _to_storage_schema(schema),
            verifySchema=False,
        )
        return conform_to_schema(rows, schema)

    def _write(
        self,
        rows: DataFrame,
        table: str,
        key: str,
        on_conflict: str,
        rows_per_write: int = ROWS_PER_WRITE,
        writers: int = WRITE_PARALLELISM,
    ) -> None:
        columns = ", ".join(map(_column, rows.columns))
        placeholders = ", ".join("?" * len(rows.columns))
        insert = f"INSERT INTO {table} ({columns}) VALUES ({placeholders}) ON CONFLICT ({_column(key)}) DO {on_conflict}"
        # The shuffle also completes any upstream read of this file, whose lock would otherwise block the writers.
        partitioned_df = rows.repartition(writers, key).sortWithinPartitions(key)
        conform_to_schema(
            partitioned_df, _to_storage_schema(rows.schema)
        ).foreachPartition(partial(_write_rows, self._path, insert, rows_per_write))

    def _schema(self, source: str) -> StructType:
        with _connection(self._path) as connection:
            connection.execute(f"CREATE TEMP VIEW _described AS SELECT * FROM {source}")
            columns = connection.execute(
                "SELECT name, type FROM pragma_table_info('_described')"
            ).fetchall()
            return record(
                **{
                    name.lower(): _infer_spark_type(
                        connection, source, name, declared_type
                    )
                    for name, declared_type in columns
                }
            )


def _fetch_rows(path: str, query: str, parameters: Iterable[tuple]) -> Iterator[tuple]:
    with _connection(path) as connection:
        connection.execute("BEGIN")
        for values in parameters:
            yield from connection.execute(query, values)


def _write_rows(
    path: str, insert: str, rows_per_write: int, rows: Iterable[tuple]
) -> None:
    with _connection(path) as connection:
        for commit_batch in batched(
            map(tuple, rows), max(ROWS_PER_COMMIT, rows_per_write)
        ):
            with _transaction(connection):
                for batch in batched(commit_batch, rows_per_write):
                    connection.executemany(insert, batch)


@contextmanager
def _connection(path: str) -> Iterator[sqlite3.Connection]:
    # With mode=rw, an executor that cannot find the file fails instead of creating its own database.
    uri = f"file:{quote(path)}?mode=rw"
    with closing(
        sqlite3.connect(
            uri, uri=True, timeout=LOCK_TIMEOUT_SECONDS, isolation_level=None
        )
    ) as connection:
        connection.create_collation(
            "DECIMAL", lambda left, right: int(Decimal(left).compare(Decimal(right)))
        )
        yield connection


@contextmanager
def _transaction(connection: sqlite3.Connection) -> Iterator[None]:
    with connection:
        connection.execute("BEGIN IMMEDIATE")
        yield


def _column(name: str) -> str:
    # Use backticks: SQLite treats an unknown double-quoted identifier as a string literal.
    return f"`{name.upper()}`"


def _literal(value: object) -> str:
    # Timestamps are stored in Spark's string format, which omits trailing zeros in fractional seconds.
    if isinstance(value, datetime.datetime) and value.microsecond:
        value = str(value).rstrip("0")
    return sql_literal(value)


def _storage_class(field: StructField) -> str:
    if field.dataType.typeName() not in SPARK_TO_SQLITE_TYPES:
        raise ValueError(f"cannot store {field.simpleString()} in an embedded database")
    return SPARK_TO_SQLITE_TYPES[field.dataType.typeName()]


def _to_storage_schema(schema: StructType) -> StructType:
    return record(
        **{field.name: SQLITE_TO_SPARK_TYPES[_storage_class(field)] for field in schema}
    )


def _column_definition(field: StructField) -> str:
    """Build column DDL whose type combines the SQLite storage class and the Spark type, such as ``TEXT date``."""
    collation = " COLLATE DECIMAL" if isinstance(field.dataType, DecimalType) else ""
    return f"{_column(field.name)} {_storage_class(field)} {field.dataType.simpleString()}{collation}"


def _infer_spark_type(
    connection: sqlite3.Connection, source: str, name: str, declared_type: str
) -> DataType:
    """Return a column's declared Spark type, or else (e.g. for a computed column) the widest type of its values."""
    storage_class, _, spark_ddl = declared_type.partition(" ")
    if storage_class in SQLITE_TO_SPARK_TYPES and spark_ddl:
        return DataType.fromDDL(spark_ddl)
    value_types = {
        type_name
        for (type_name,) in connection.execute(
            f"SELECT DISTINCT UPPER(typeof({_column(name)})) FROM {source}"
        )
    }
    candidate_types = [
        SQLITE_TO_SPARK_TYPES[type_name]
        for type_name in ("BLOB", "TEXT", "REAL", "INTEGER")
        if type_name in value_types
    ]
    return next(iter(candidate_types), LONG if "INT" in declared_type.upper() else TEXT)
