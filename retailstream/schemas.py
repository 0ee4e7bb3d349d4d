"""Explicit schemas for all inputs, messages and stored dimensions. Schema inference is never used."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INT = IntegerType()
LONG = LongType()
TEXT = StringType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
MONEY = DecimalType(16, 2)
MONEY_TOTAL = DecimalType(38, 2)
CDC_MONEY = DecimalType(20, 6)
CDC_PRICE = DecimalType(38, 18)


def record(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``fields`` as nullable columns."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of ``df`` to match ``schema``, filling missing columns with null."""
    existing_columns = set(df.columns)

    def build_cast_expr(field: StructField) -> str:
        source_expr = f"`{field.name}`" if field.name in existing_columns else "NULL"
        return (
            f"CAST({source_expr} AS {field.dataType.simpleString()}) AS `{field.name}`"
        )

    return df.selectExpr(*map(build_cast_expr, schema))


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with ``schema`` that the optimizer recognizes as empty."""
    return conform_to_schema(spark.range(1).drop("id"), schema).limit(0)


# Record schemas of the shop's source database, by table name.
RECORD_SCHEMAS = {
    "order_info": record(
        id=LONG,
        province_id=LONG,
        order_status=TEXT,
        user_id=LONG,
        final_total_amount=MONEY,
        benefit_reduce_amount=MONEY,
        original_total_amount=MONEY,
        feight_fee=MONEY,
        expire_time=TIMESTAMP,
        create_time=TIMESTAMP,
        operate_time=TIMESTAMP,
    ),
    "order_detail": record(
        id=LONG,
        order_id=LONG,
        sku_id=LONG,
        order_price=MONEY,
        sku_num=LONG,
        sku_name=TEXT,
        create_time=TIMESTAMP,
    ),
    "user_info": record(id=LONG, user_level=TEXT, birthday=DATE, gender=TEXT),
    "sku_info": record(
        id=LONG,
        spu_id=LONG,
        price=MONEY,
        sku_name=TEXT,
        tm_id=LONG,
        category3_id=LONG,
        create_time=TIMESTAMP,
    ),
    "spu_info": record(id=LONG, spu_name=TEXT),
    "base_trademark": record(tm_id=LONG, tm_name=TEXT),
    "base_category3": record(id=LONG, name=TEXT, category2_id=LONG),
    "base_province": record(id=LONG, name=TEXT, area_code=TEXT, iso_code=TEXT),
}
DIMENSIONS = (
    "user_info",
    "sku_info",
    "spu_info",
    "base_trademark",
    "base_category3",
    "base_province",
)


def _with_money_type(money_type: DataType, schema: StructType) -> StructType:
    return record(
        **{
            field.name: money_type if field.dataType == MONEY else field.dataType
            for field in schema
        }
    )


# The same records in CDC messages, where amounts can have more than two decimal places.
CDC_SCHEMAS = {
    table: _with_money_type(CDC_PRICE if table in DIMENSIONS else CDC_MONEY, schema)
    for table, schema in RECORD_SCHEMAS.items()
}


def get_primary_key(table: str) -> str:
    """Return the name of the primary key column of ``table``."""
    return RECORD_SCHEMAS[table].names[0]


# Every message has a feed offset and an arrival time. A CDC message can contain multiple records, each
# identified by its index in the message.
DELIVERY_SCHEMA = record(seq=LONG, arrived_at=TIMESTAMP)
ORIGIN_SCHEMA = record(DELIVERY_SCHEMA, element_no=INT)

# A message's position in the broker, and a consumer group's offsets per topic partition.
POSITION_SCHEMA = record(topic=TEXT, partition_id=LONG, offset=LONG)
OFFSETS_SCHEMA = record(
    group_id=TEXT,
    topic=TEXT,
    partition_id=LONG,
    first_offset=LONG,
    partition_offset=LONG,
    messages=LONG,
)

DEVICE_ATTRIBUTES_SCHEMA = record(ar=TEXT, ba=TEXT, ch=TEXT, md=TEXT, os=TEXT, vc=TEXT)
LOG_COMMON_SCHEMA = record(record(mid=TEXT, uid=TEXT), DEVICE_ATTRIBUTES_SCHEMA)
START_INFO_SCHEMA = record(
    entry=TEXT,
    loading_time=LONG,
    open_ad_id=LONG,
    open_ad_ms=LONG,
    open_ad_skip_ms=LONG,
)

# Input table schemas, by table name.
TABLE_SCHEMAS = {
    "app_log": record(DELIVERY_SCHEMA, body=TEXT),
    "startup_log": record(
        DELIVERY_SCHEMA,
        record(mid=TEXT, uid=LONG),
        DEVICE_ATTRIBUTES_SCHEMA,
        start_info=START_INFO_SCHEMA,
        ts=LONG,
    ),
    "cdc_feed": record(DELIVERY_SCHEMA, topic=TEXT, partition_id=LONG, payload=TEXT),
    "user_status": record(user_id=LONG, is_consumed=BOOLEAN),
    **{
        name: record(DELIVERY_SCHEMA, schema) for name, schema in RECORD_SCHEMAS.items()
    },
}

USER_DEMOGRAPHICS_SCHEMA = record(age_group=TEXT, gender_name=TEXT)
PARENT_NAMES_SCHEMA = record(spu_name=TEXT, tm_name=TEXT, category3_name=TEXT)
SKU_ATTRIBUTES_SCHEMA = record(
    record(spu_id=LONG, tm_id=LONG, category3_id=LONG), PARENT_NAMES_SCHEMA
)
HEADER_ATTRIBUTES_SCHEMA = record(
    create_date=TEXT,
    create_hour=TEXT,
    is_first_order=BOOLEAN,
    province_name=TEXT,
    province_area_code=TEXT,
    province_iso_code=TEXT,
    user_age_group=TEXT,
    user_gender=TEXT,
)

# One row per order line, denormalized with its order header, dimension attributes and allocated payment amount.
ORDER_WIDE = record(
    record(order_detail_id=LONG, order_id=LONG),
    RECORD_SCHEMAS["order_info"][1:],
    HEADER_ATTRIBUTES_SCHEMA,
    record(sku_id=LONG, sku_price=MONEY, sku_num=LONG, sku_name=TEXT),
    SKU_ATTRIBUTES_SCHEMA,
    final_detail_amount=MONEY_TOTAL,
)
CDC_WIDE_SCHEMA = _with_money_type(CDC_MONEY, ORDER_WIDE)

QUARANTINE_SCHEMA = record(ORIGIN_SCHEMA, reason=TEXT, raw=TEXT)
