"""Strict parsing of untrusted JSON using Spark's variant type.

``from_json`` accepts truncated input and trailing text, turns quoted numbers into null and can't distinguish an object
from its JSON-encoded string. A variant preserves each value's JSON type and exact digits for per-field validation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    TimestampNTZType,
)

INTEGER_PATTERN = r"\A-?[0-9]+\z"
DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIMESTAMP_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def parse_object(json_text: Column, fields_ddl: str) -> Column:
    """Parse ``json_text`` into a struct of ``fields_ddl``; null unless it is exactly one complete JSON object.

    Spark stops parsing after the first value. To detect trailing content, the text is wrapped in an array followed
    by a sentinel (its own hash, which it cannot contain). The sentinel must be parsed as the second element.
    """
    sentinel = F.xxhash64(json_text)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), json_text, F.lit(","), sentinel.cast("string"), F.lit("]"))
    )

    def extract_object(pair: Column) -> Column:
        sentinel_matches = F.try_variant_get(pair, "$[1]", "long") == sentinel
        return F.when(
            sentinel_matches, F.try_variant_get(pair, "$[0]", f"struct<{fields_ddl}>")
        )

    return F.transform(F.array(wrapped), extract_object)[0]


def with_parsed_column(df: DataFrame, name: str, parsed: Column) -> DataFrame:
    """Add an expensive column so that it is evaluated only once per row.

    With a plain projection, Catalyst would inline the expression into every downstream filter that references it.
    """
    return df.withColumn(name, F.explode(F.array(parsed)))


def kind(value: Column) -> Column:
    """Return the JSON type of a variant: ``null``, ``string``, ``number`` or ``other``."""
    type_name = F.substring_index(F.schema_of_variant(value), "(", 1)
    return (
        F.when(type_name == "STRING", "string")
        .when(type_name == "VOID", "null")
        .when(type_name.isin("BIGINT", "DECIMAL", "DOUBLE"), "number")
        .otherwise("other")
    )


def is_object(value: Column) -> Column:
    """Check whether a variant is an object without inspecting its fields."""
    return value.try_cast("struct<>").isNotNull()


def text(value: Column) -> Column:
    """Return a string's decoded text or any other value's JSON text; null for JSON null."""
    return value.try_cast("string")


def string(value: Column) -> Column:
    """Return the text of a JSON string, or null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", text(value))


def matching(raw_text: Column, pattern: str, target_type: DataType | str) -> Column:
    """Cast ``raw_text`` to ``target_type``; null if it doesn't match ``pattern`` or the cast fails."""
    return F.when(raw_text.rlike(pattern), raw_text.try_cast(target_type))


def parse_unsigned_int(value: Column, max_digits: int) -> Column:
    """Parse a quoted or unquoted unsigned integer of 1 to ``max_digits`` digits; null for anything else."""
    return F.when(
        text(value).rlike(rf"\A[0-9]{{1,{max_digits}}}\z"), typed(value, LongType())
    )


def extract_decimal_string(value: Column) -> Column:
    """Return a quoted or unquoted number as a string, provided it has no exponent."""
    return F.when(
        F.schema_of_variant(value) != "DOUBLE",
        matching(text(value), DECIMAL_PATTERN, "string"),
    )


def typed(value: Column, target_type: DataType) -> Column:
    """Strictly cast a variant to ``target_type``. Numbers may be quoted; invalid values become null."""
    match target_type:
        case StringType():
            return text(value)
        case LongType():
            is_int_or_string = F.schema_of_variant(value).isin("BIGINT", "STRING")
            return F.when(
                is_int_or_string, matching(text(value), INTEGER_PATTERN, target_type)
            )
        case DecimalType() | DoubleType():
            return extract_decimal_string(value).try_cast(target_type)
        case DateType():
            return matching(text(value), DATE_PATTERN, target_type)
        case TimestampNTZType():
            return matching(text(value), TIMESTAMP_PATTERN, target_type)
    raise TypeError(f"no JSON reader for {target_type.simpleString()}")
