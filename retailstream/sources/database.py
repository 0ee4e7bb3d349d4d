"""JDBC database access. Column names are uppercase in the database and lowercase in Spark."""

import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from urllib.parse import urlparse

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from retailstream.sources.sql import (
    READ_PARALLELISM,
    ROWS_PER_WRITE,
    WRITE_PARALLELISM,
    sql_literal,
)
from retailstream.sources.sqlite import SqliteDatabase
from retailstream.storage import materialize, work_folder

log = logging.getLogger(__name__)

SETTINGS_PREFIX = "spark.retailstream.database."
JDBC_FETCH_SIZE = 10_000
MAX_APPEND_ATTEMPTS = 3


class Database:
    """Client for the database at a JDBC ``url``. ``properties`` holds extra JDBC options, such as the user."""

    def __init__(
        self, spark: SparkSession, url: str, properties: Mapping[str, str] | None = None
    ):
        self._spark = spark
        self._url = url
        self._properties = dict(properties or {})
        self._dialect = getattr(
            spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects"
        ).get(url)

    def read_table(
        self, table: str, split_by: str | None = None, readers: int = READ_PARALLELISM
    ) -> DataFrame:
        """Read a table, optionally in ``readers`` range partitions on the integer column ``split_by``."""
        return self._read(
            dbtable=table,
            **(self._ranges(table, split_by, readers) if split_by else {}),
        )

    def read_query(self, sql: str, **parameters: object) -> DataFrame:
        """Run a query, replacing each ``{name}`` placeholder with the matching parameter."""
        return self._read(
            query=sql.format(
                **{name: sql_literal(value) for name, value in parameters.items()}
            )
        )

    def rows_for(
        self, table: str, keys_df: DataFrame, readers: int = READ_PARALLELISM
    ) -> DataFrame:
        """Look up rows of ``table`` by key. ``keys_df`` has a single integer column named after the key column.

        The executors write the keys to a staging table and the join runs in the database. Only matching rows are
        transferred, and the number of keys is not limited by the maximum statement length.
        """
        (key,) = keys_df.columns
        key_column = self._column(key)
        keys_table = f"WANTED_{uuid.uuid4().hex[:16].upper()}"
        self.create(keys_table, keys_df, key)
        try:
            self.append(keys_df.dropna().distinct(), keys_table, key)
            subquery = f"(SELECT * FROM {table} WHERE {key_column} IN (SELECT {key_column} FROM {keys_table})) matches"
            return materialize(
                self._read(dbtable=subquery, **self._ranges(keys_table, key, readers))
            )
        finally:
            self.execute(f"DROP TABLE {keys_table}")

    def append(
        self,
        rows: DataFrame,
        table: str,
        key: str,
        rows_per_write: int = ROWS_PER_WRITE,
        writers: int = WRITE_PARALLELISM,
    ) -> None:
        """Append the ``rows`` whose ``key`` is not in the table, creating it with a unique key index if needed.

        Each write task commits atomically. If an executor is lost just after committing, the unique index rejects
        the retried task, and the next attempt writes only the rows that are still missing.
        """
        if not self.has_table(table):
            self.create(table, rows, key)
        for attempt in range(1, MAX_APPEND_ATTEMPTS + 1):
            partitioning = self._ranges(table, key, READ_PARALLELISM)
            missing_df = (
                rows.join(self._read(dbtable=table, **partitioning), key, "left_anti")
                if partitioning
                else rows
            )
            # Repartition explicitly: the JDBC writer's own coalesce would reduce upstream parallelism.
            partitioned_df = missing_df.repartition(writers, key).sortWithinPartitions(
                key
            )
            try:
                return (
                    self._writer(partitioned_df, table, rows_per_write, writers)
                    .mode("append")
                    .save()
                )
            except Py4JJavaError:
                if attempt == MAX_APPEND_ATTEMPTS:
                    raise
                log.warning(
                    "appending to %s failed; sending the missing rows again",
                    table,
                    exc_info=True,
                )

    def upsert(
        self, rows: DataFrame, table: str, key: str, version: Sequence[str] = ()
    ) -> None:
        """Upsert ``rows``, which must be unique on ``key``, into the table.

        The executors load a staging table, which is merged in one transaction so that readers see an atomic update.
        An existing row is kept if its ``version`` columns are newer than those of the incoming row.
        """
        if not self.has_table(table):
            return self.append(rows, table, key)
        staging_table = f"STAGED_{uuid.uuid4().hex[:16].upper()}"
        key_column = self._column(key)
        columns = ", ".join(map(self._column, rows.columns))
        existing_is_newer = f"{table}.{key_column} = {staging_table}.{key_column} AND ({self._comes_after(table, staging_table, version)})"
        self.create(staging_table, rows, key)
        try:
            self.append(rows, staging_table, key)
            self.execute(
                f"DELETE FROM {staging_table} WHERE EXISTS (SELECT 1 FROM {table} WHERE {existing_is_newer})",
                f"DELETE FROM {table} WHERE {key_column} IN (SELECT {key_column} FROM {staging_table})",
                f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging_table}",
            )
        finally:
            self.execute(f"DROP TABLE {staging_table}")

    def execute(self, *statements: str) -> None:
        """Run ``statements`` in a single transaction."""
        with self._connection() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
            except Py4JJavaError:
                connection.rollback()
                raise
            connection.commit()

    def create(
        self,
        table: str,
        template_df: DataFrame,
        key: str,
        index_columns: Sequence[str] = (),
    ) -> None:
        """Create an empty table with ``template_df``'s schema, indexed on ``key`` (unique) and each index column."""
        self._writer(template_df.limit(0), table).mode("error").save()
        prefix = table.replace(".", "_")
        self.execute(
            f"CREATE UNIQUE INDEX {prefix}_KEY ON {table} ({self._column(key)})",
            *(
                f"CREATE INDEX {prefix}_{name.upper()} ON {table} ({self._column(name)})"
                for name in index_columns
            ),
        )

    def has_table(self, table: str) -> bool:
        with self._connection() as connection:
            try:
                return connection.createStatement().execute(
                    f"SELECT 1 FROM {table} WHERE 1 = 0"
                )
            except Py4JJavaError:
                return False

    def _comes_after(
        self, left_table: str, right_table: str, order_by: Sequence[str]
    ) -> str:
        """Build a predicate that the left row sorts after the right row. Tuple comparison is not portable."""
        condition = "1 = 0"
        for column in map(self._column, reversed(order_by)):
            left = f"{left_table}.{column}"
            right = f"{right_table}.{column}"
            condition = f"{left} > {right} OR {left} = {right} AND ({condition})"
        return condition

    def _ranges(self, table: str, key: str, readers: int) -> dict[str, object]:
        """Return JDBC partitioning options for the key range of ``table``, or ``{}`` if the table is empty."""
        key_column = self._column(key)
        min_key, max_key = self._read(
            query=f"SELECT MIN({key_column}) lowest, MAX({key_column}) highest FROM {table}"
        ).first()
        if min_key is None:
            return {}
        return {
            "partitionColumn": key.upper(),
            "lowerBound": min_key,
            "upperBound": max_key,
            "numPartitions": readers,
        }

    def _read(self, **options: object) -> DataFrame:
        reader = self._spark.read.format("jdbc").options(
            url=self._url, fetchsize=JDBC_FETCH_SIZE, preferTimestampNTZ=True
        )
        df = reader.options(**self._properties, **options).load()
        return df.toDF(*(name.lower() for name in df.columns))

    def _writer(
        self,
        rows: DataFrame,
        table: str,
        rows_per_write: int = ROWS_PER_WRITE,
        writers: int = WRITE_PARALLELISM,
    ) -> DataFrameWriter:
        writer = (
            rows.toDF(*(name.upper() for name in rows.columns))
            .write.format("jdbc")
            .options(**self._properties)
        )
        return writer.options(
            url=self._url,
            dbtable=table,
            batchsize=rows_per_write,
            numPartitions=writers,
        )

    def _column(self, name: str) -> str:
        return self._dialect.quoteIdentifier(name.upper())

    @contextmanager
    def _connection(self) -> Iterator:
        """Open a connection through Spark's JDBC connection factory, so that the same options and jars apply."""
        jvm = self._spark._jvm
        options = getattr(
            jvm, "org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions"
        )(self._url, "unused", jvm.PythonUtils.toScalaMap(self._properties))
        connection = self._dialect.createConnectionFactory(options).apply(-1)
        try:
            yield connection
        finally:
            connection.close()


AnyDatabase = Database | SqliteDatabase


@contextmanager
def connect(spark: SparkSession, url: str | None = None) -> Iterator[AnyDatabase]:
    """Connect to ``url``. Session settings under ``SETTINGS_PREFIX`` supply JDBC options, including a default URL.

    If no URL is set, yield a new embedded database. Local sessions use Derby, which is visible only within the
    process. Clusters use a SQLite file in the shared work folder, which must be on a mounted file system.
    """
    settings = spark.conf.getAll.items()
    options = {
        key.removeprefix(SETTINGS_PREFIX): value
        for key, value in settings
        if key.startswith(SETTINGS_PREFIX)
    }
    configured_url = options.pop("url", None)
    if url or configured_url:
        yield Database(spark, url or configured_url, options)
        return
    folder = work_folder(spark, "database")
    if spark.sparkContext.master.partition("[")[0] != "local":
        scheme, _, path = folder.uri().partition(":")
        if scheme != "file":
            raise ValueError(
                f"set {SETTINGS_PREFIX}url to a database that all executors can reach"
            )
        folder.create()
        yield SqliteDatabase(spark, f"{path}/data.sqlite")
        return
    derby_home = urlparse(folder.create().path).path
    system_properties = spark._jvm.java.lang.System.getProperties()
    system_properties.putIfAbsent("derby.stream.error.file", f"{derby_home}/derby.log")
    # A writer may hold a table lock until it commits, so let the other writers wait indefinitely.
    system_properties.putIfAbsent("derby.locks.waitTimeout", "-1")
    try:
        yield Database(spark, f"jdbc:derby:{derby_home}/data;create=true")
    finally:
        # Derby signals a successful shutdown by raising an exception.
        with suppress(Py4JJavaError):
            spark._jvm.java.sql.DriverManager.getConnection(
                f"jdbc:derby:{derby_home}/data;shutdown=true"
            )
