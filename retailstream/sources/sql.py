"""Read and write defaults and query parameter formatting shared by the SQL database backends."""

import datetime
from decimal import Decimal

ROWS_PER_WRITE = 100
WRITE_PARALLELISM = 2
READ_PARALLELISM = 8


def sql_literal(value: object) -> str:
    """Format a SQL literal. Spark's JDBC reader cannot bind parameters, so values unsafe to inline are rejected."""
    match value:
        case None:
            return "NULL"
        case bool():
            return str(value).upper()
        case int() | float() | Decimal():
            return f"({value})"
        case datetime.date():
            return f"'{value}'"
        # Backslash escaping differs between SQL dialects.
        case str() if "\\" not in value:
            return "'" + value.replace("'", "''") + "'"
    raise ValueError(f"cannot use {value!r} as a query parameter")
