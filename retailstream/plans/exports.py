"""Exports to and lookups from external systems: JSON topics and SQL databases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstream.defaults import REPORT_DAY
from retailstream.functions.money import gross, cast_decimals_to_double, total
from retailstream.functions.times import format_date, in_date_range
from retailstream.operators.joins import join_dimension
from retailstream.operators.versions import first_per_key
from retailstream.plans.shop import Shop
from retailstream.schemas import ORDER_WIDE, RECORD_SCHEMAS, TEXT, record
from retailstream.sources.database import connect
from retailstream.sources.feeds import read_feed
from retailstream.sources.sql import ROWS_PER_WRITE, WRITE_PARALLELISM
from retailstream.storage import resolve_folder, materialize

LINE_MESSAGE_SCHEMA = record(RECORD_SCHEMAS["order_detail"][:-1], create_time=TEXT)


def publish_lines_as_json(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each order line as a JSON message to a new topic folder, then read back and return the messages."""
    topic = resolve_folder(spark, output, "order_line_messages")
    lines = first_per_key(read_feed(spark, data_dir, "order_detail"), "id")
    truncated_create_time = F.substring_index(
        F.col("create_time").cast("string"), ".", 1
    )
    message = F.to_json(F.struct(*LINE_MESSAGE_SCHEMA.names))
    lines.withColumn("create_time", truncated_create_time).select(message).write.text(
        topic.path
    )

    messages = spark.read.text(topic.path, lineSep="\n").withColumnRenamed(
        "value", "message"
    )
    parsed = messages.withColumn("line", F.from_json("message", LINE_MESSAGE_SCHEMA))
    return cast_decimals_to_double(parsed.select("line.*", "message"))


def fetch_users_of_orders(
    spark: SparkSession,
    data_dir: str,
    day: str = REPORT_DAY,
    url: str | None = None,
    table: str = "USER_INFO",
) -> DataFrame:
    """Upsert current users into a database table, then fetch those referenced by order messages received on ``day``."""
    shop = Shop(spark, data_dir)
    batch = shop.feed("order_info").where(in_date_range(F.col("arrived_at"), day, day))
    counts_by_user = batch.groupBy(F.col("user_id").alias("id")).agg(
        F.count("*").alias("batch_rows")
    )
    with connect(spark, url) as database:
        database.upsert(shop.current("user_info"), table, "id")
        return database.rows_for(table, counts_by_user.select("id")).join(
            counts_by_user, "id"
        )


def export_order_wide(
    spark: SparkSession,
    data_dir: str,
    url: str | None = None,
    table: str = "ORDER_WIDE",
    rows_per_write: int = ROWS_PER_WRITE,
    writers: int = WRITE_PARALLELISM,
) -> DataFrame:
    """Append lines joined to their order headers to a database table and return the table's daily control totals."""
    shop = Shop(spark, data_dir)
    order_wide = join_dimension(shop.lines(), shop.headers(), "order_id")
    order_wide = order_wide.select(
        *(name for name in ORDER_WIDE.names if name in order_wide.columns)
    )
    with connect(spark, url) as database:
        database.append(order_wide, table, "order_detail_id", rows_per_write, writers)
        stored = database.read_table(table, split_by="order_detail_id")
        control_totals = stored.groupBy(
            format_date(F.col("create_time")).alias("create_date")
        ).agg(
            F.count("*").alias("line_count"),
            F.count_distinct("order_id").alias("order_count"),
            total("sku_num").alias("sku_num"),
            total(gross("sku_price", "sku_num")).alias("gross_amount"),
            total(F.length("sku_name")).alias("name_chars"),
        )
        return materialize(cast_decimals_to_double(control_totals))
