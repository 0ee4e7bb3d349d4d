"""Parsing of change data capture (CDC) messages.

A change message is a JSON object with ``table``, ``type`` and ``data``, where ``data`` is a single record or an
array of records, depending on the CDC tool.
"""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from retailstream.functions import json
from retailstream.functions.times import extract_date_string
from retailstream.parallel import ensure_parallelism
from retailstream.schemas import (
    CDC_SCHEMAS,
    LONG,
    ORIGIN_SCHEMA,
    RECORD_SCHEMAS,
    get_primary_key,
)

MALFORMED_REASON = "not a JSON object with table and type"
ODS_PREFIX = "ods_"

_FIELDS_TYPE = "map<string, variant>"
_LONG_DECIMAL_PATTERN = r"\.(?:[0-9]{4}|(?<=[0-9]{8}\.))"


@dataclass(frozen=True)
class Envelope:
    """A CDC tool's message format: the accepted shapes of ``data``, and whether ``type`` is case-insensitive."""

    arrays: bool = True
    objects: bool = True
    any_case: bool = True


ANY_ENVELOPE = Envelope()
ARRAY_ENVELOPE = Envelope(objects=False)
OBJECT_ENVELOPE = Envelope(arrays=False, any_case=False)


def parse_changes(
    messages: DataFrame, envelope: Envelope = ANY_ENVELOPE, *, with_text: bool = False
) -> DataFrame:
    """Parse ``messages`` into one row per non-empty record and one per malformed message (flagged ``broken``).

    Adds ``source_table``, ``change_type``, ``element_no`` and ``fields``, a map of field names to variants.
    ``with_text`` also adds ``record``: the record's JSON text, or the raw payload of a malformed message.
    """
    message = json.parse_object(
        F.col("payload"), "table: variant, type: variant, data: variant"
    )
    change_type = json.string(F.col("message.type"))
    changes = json.with_parsed_column(
        ensure_parallelism(messages), "message", message
    ).withColumns(
        {
            "source_table": json.string(F.col("message.table")),
            "change_type": F.lower(change_type) if envelope.any_case else change_type,
            "many": F.when(
                F.lit(envelope.arrays),
                F.col("message.data").try_cast(f"array<{_FIELDS_TYPE}>"),
            ),
            "one": F.when(
                F.lit(envelope.objects), F.col("message.data").try_cast(_FIELDS_TYPE)
            ),
        }
    )
    changes = changes.withColumn(
        "broken", F.col("source_table").isNull() | F.col("change_type").isNull()
    )

    is_valid = ~F.col("broken")
    array_cols = {
        "fields": F.coalesce(
            F.when(is_valid, F.col("many")), F.array(F.when(is_valid, F.col("one")))
        )
    }
    if with_text:
        array_cols["record"] = _extract_record_json(array_cols["fields"])
    exploded = changes.withColumns(array_cols).select(
        *(name for name in messages.columns if name != "payload"),
        "source_table",
        "change_type",
        "broken",
        F.posexplode(F.arrays_zip(*array_cols)).alias("element_no", "element"),
    )
    return (
        exploded.select("*", "element.*")
        .drop("element")
        .where(F.col("broken") | (F.size("fields") > 0))
    )


def parse_table_changes(
    messages: DataFrame, tables: Collection[str], *, with_text: bool = False
) -> DataFrame:
    """Run ``parse_changes`` for ``tables`` only. Messages that cannot match are filtered out before parsing."""
    may_match_table = F.col("payload").contains("\\u")
    for table in tables:
        may_match_table |= F.col("payload").contains(table)
    records = parse_changes(messages.where(may_match_table), with_text=with_text)
    return records.where(~F.col("broken") & F.col("source_table").isin(*tables))


def is_forwarded() -> Column:
    """Return whether to forward a change to the warehouse: known tables, no deletes, only inserts of order headers."""
    table = F.col("source_table")
    change_type = F.col("change_type")
    is_allowed_type = F.when(table == "order_info", change_type == "insert").otherwise(
        change_type != "delete"
    )
    return table.isin(*RECORD_SCHEMAS) & is_allowed_type


def record_id() -> Column:
    """Return a parsed record's primary key, or null if it is not an integer."""
    return json.typed(F.col("fields")[_primary_key_name()], LONG)


def record_id_text() -> Column:
    """Return a parsed record's primary key as its original text. A variant would drop a decimal's trailing zeros."""
    value = F.col("fields")[_primary_key_name()]
    raw_text = F.call_function(
        "get_json_object", F.col("record"), F.concat(F.lit("$."), _primary_key_name())
    )
    return F.when(F.schema_of_variant(value).startswith("DECIMAL"), raw_text).otherwise(
        json.text(value)
    )


def extract_creation_date() -> Column:
    """Extract the date prefix of a parsed record's ``create_time``, even if the value is not a valid timestamp."""
    return extract_date_string(json.text(F.col("fields")["create_time"]))


def parse_record(text: Column) -> Column:
    """Parse a record's JSON text into a ``fields`` map."""
    return F.try_parse_json(text).try_cast(_FIELDS_TYPE)


def extract_typed_fields(schema: StructType) -> list[Column]:
    """Extract the columns of ``schema`` from ``fields``. A field that fails to parse doesn't affect the others."""
    return [
        json.typed(F.col("fields")[field.name], field.dataType).alias(field.name)
        for field in schema
    ]


def typed_records(records: DataFrame, table: str, *extra_cols: Column) -> DataFrame:
    """Project ``records`` to the feed schema of ``table`` plus ``extra_cols``. Drops rows with a null primary key."""
    return records.select(
        *ORIGIN_SCHEMA.names, *extract_typed_fields(CDC_SCHEMAS[table]), *extra_cols
    ).dropna(subset=[get_primary_key(table)])


def _primary_key_name() -> Column:
    return F.create_map(
        [
            F.lit(name)
            for table in RECORD_SCHEMAS
            for name in (table, get_primary_key(table))
        ]
    )[F.col("source_table")]


def _extract_record_json(records: Column) -> Column:
    """Return the JSON text of each of a message's ``records``.

    ``from_json`` preserves field order and decimal notation, but round-trips decimals through a double. The rare
    message whose decimals would lose precision is serialised from the variants instead, which keep every digit.
    """
    payload = F.col("payload")
    return (
        F.when(F.col("broken"), F.array(payload))
        .when(
            payload.rlike(_LONG_DECIMAL_PATTERN),
            F.transform(records, lambda fields: F.to_json(fields)),
        )
        .when(
            F.col("many").isNotNull(),
            F.from_json(payload, "data array<string>")["data"],
        )
        .otherwise(F.array(F.from_json(payload, "data string")["data"]))
    )
