"""Enrich order headers and lines and prepare them for the wide order table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailstream.defaults import STATS_WINDOW_SECONDS
from retailstream.functions.times import (
    format_date,
    floor_time,
    hour_label,
    timestamp_literal,
)
from retailstream.operators.joins import join_dimension
from retailstream.schemas import SKU_ATTRIBUTES_SCHEMA

DEFAULT_OPERATE_TIME = "1970-01-01 00:00:00"


def rename_header_columns(orders: DataFrame) -> DataFrame:
    """Rename order header columns to match the wide table schema."""
    return orders.withColumnsRenamed(
        {
            "id": "order_id",
            "seq": "header_seq",
            "element_no": "header_element_no",
            "arrived_at": "header_arrived_at",
        }
    )


def rename_line_columns(lines: DataFrame) -> DataFrame:
    """Rename order line columns to match the wide table schema. Drop ``create_time``, which comes from the header."""
    return lines.drop("create_time").withColumnsRenamed(
        {"id": "order_detail_id", "order_price": "sku_price"}
    )


def with_operate_time(wide_orders: DataFrame) -> DataFrame:
    """Fill null ``operate_time`` values with the default, since the column is never null in the wide table."""
    return wide_orders.withColumn(
        "operate_time",
        F.coalesce("operate_time", timestamp_literal(DEFAULT_OPERATE_TIME)),
    )


def with_day_and_hour(df: DataFrame) -> DataFrame:
    """Add ``create_date`` and ``create_hour``, preserving a ``create_date`` column set by an upstream layer."""
    create_time = F.col("create_time")
    create_date = (
        F.col("create_date")
        if "create_date" in df.columns
        else format_date(create_time)
    )
    return df.withColumns(
        {"create_date": create_date, "create_hour": hour_label(F.hour(create_time))}
    )


def enrich_headers(
    orders: DataFrame, provinces: DataFrame, users: DataFrame
) -> DataFrame:
    """Add date, hour, province and user demographics. Orders with no matching province or user are dropped."""
    province_attributes = provinces.select(
        F.col("id").alias("province_id"),
        *(
            F.col(name).alias(f"province_{name}")
            for name in ("name", "area_code", "iso_code")
        ),
    )
    user_attributes = users.select(
        F.col("id").alias("user_id"),
        F.col("age_group").alias("user_age_group"),
        F.col("gender_name").alias("user_gender"),
    )
    return with_day_and_hour(
        join_dimension(
            join_dimension(orders, user_attributes, "user_id"),
            province_attributes,
            "province_id",
        )
    )


def enrich_lines(lines: DataFrame, skus: DataFrame) -> DataFrame:
    """Add the SKU's product hierarchy IDs and names. Lines with no matching SKU are dropped."""
    return join_dimension(
        lines,
        skus.select(F.col("id").alias("sku_id"), *SKU_ATTRIBUTES_SCHEMA.names),
        "sku_id",
    )


def by_order_time() -> Column:
    """Return a sort key that orders a user's headers by creation time, then order ID."""
    return F.struct("create_time", "order_id")


def by_arrival() -> Column:
    """Return a sort key for a user's headers in streaming order: arrival window, then creation time and order ID."""
    return F.struct(
        floor_time(F.col("header_arrived_at"), STATS_WINDOW_SECONDS).alias("slice"),
        "create_time",
        "order_id",
    )


def get_first_orders(headers: DataFrame, sort_key: Column) -> DataFrame:
    """Return ``user_id`` and ``first_order_id`` for each user, ignoring orders with a null ``create_time``."""
    valid_headers = headers.where(
        F.col("user_id").isNotNull() & F.col("create_time").isNotNull()
    )
    return valid_headers.groupBy("user_id").agg(
        F.min(sort_key)["order_id"].alias("first_order_id")
    )


def flag_first_orders(
    headers: DataFrame, first_orders: DataFrame, id_column: str = "order_id"
) -> DataFrame:
    """Add ``is_first_order``. The join key is the order ID, which avoids skew from users with many orders."""
    flags = first_orders.select(
        F.col("first_order_id").alias(id_column), F.lit(True).alias("is_first_order")
    )
    return headers.join(flags, id_column, "left").fillna({"is_first_order": False})


def flag_first_orders_in_history(
    headers: DataFrame, user_status: DataFrame
) -> DataFrame:
    """Flag each user's earliest order with ``is_first_order``. Users in ``user_status`` are never flagged."""
    first_orders = get_first_orders(headers, by_order_time())
    return flag_first_orders(
        headers, first_orders.join(user_status, "user_id", "left_anti")
    )
