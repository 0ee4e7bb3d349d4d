"""Exact monetary arithmetic. Amounts remain decimals until they are converted for report output."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

SAFE_FACTOR = 1 << 29


def coalesce_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def total(value: Column | str) -> Column:
    """Sum ``value``, returning 0 instead of null for empty or all-null input."""
    return coalesce_zero(F.sum(value))


def gross(price: Column | str, quantity: Column | str) -> Column:
    """Multiply price by quantity, treating nulls as 0."""
    return coalesce_zero(price) * coalesce_zero(quantity)


def share_to_the_cent(part: Column, whole: Column, paid: Column, places: int) -> Column:
    """Return ``paid * part / whole`` rounded half up to cents, or 0 if ``whole`` is 0. Inputs have scale ``places``.

    Truncating the quotient after one extra decimal place does not affect rounding. Slower decimal arithmetic is used
    only if the product could overflow 64 bits; that path splits off the integer quotient first to keep it small.
    The result is null if it would need more than 38 digits.
    """
    part_units, whole_units, paid_units = (
        (amount * 10**places).cast("long") for amount in (part, whole, paid)
    )
    mills = _div(part_units * paid_units * 10, whole_units * 10 ** (places - 2))
    fast_path_share = _div(F.round(mills, -1), F.lit(10)) * F.lit(Decimal("0.01"))
    remainder_share = _decimal_div(
        F.try_multiply(part % whole, paid * 1000), whole
    ) * F.lit(Decimal("0.001"))
    fallback_share = F.round(
        F.try_add(F.try_multiply(_decimal_div(part, whole), paid), remainder_share), 2
    )
    limit = SAFE_FACTOR // 10**places
    fits_in_long = (
        part.between(-limit, limit)
        & whole.between(-limit, limit)
        & paid.between(-limit, limit)
    )
    return (
        F.when(whole == 0, 0)
        .when(fits_in_long, fast_path_share)
        .otherwise(fallback_share)
    )


def share_in_whole_units(
    part: Column, whole: Column, paid: Column, places: int
) -> Column:
    """Return ``share_to_the_cent`` truncated toward zero to whole currency units."""
    share = share_to_the_cent(part, whole, paid, places)
    return share - share % 1


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double, the type that charts and JSON clients expect."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: F.col(name).cast("double") for name in decimal_cols})


def _div(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)


def _decimal_div(dividend: Column, divisor: Column) -> Column:
    """Compute the integer quotient of two decimals, avoiding the 64-bit overflow of ``_div``."""
    return F.try_divide(dividend - dividend % divisor, divisor).cast("decimal(38, 0)")
