"""Parse raw app logs and derive daily device activity from startup events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailstream.functions import json
from retailstream.functions.times import (
    millis_to_date,
    format_date,
    hour_label,
    millis_to_hour,
)
from retailstream.operators.versions import first_per_key
from retailstream.parallel import ensure_parallelism
from retailstream.schemas import LOG_COMMON_SCHEMA

STARTUP = "startup"
EVENT = "event"
REJECTED = "rejected"
CLOCK_DIGITS, STAY_DIGITS = 13, 9

_ROUTING_SCHEMA = "start: variant, ts: variant, common: struct<mid: string>"


def route_logs(logs: DataFrame) -> DataFrame:
    """Add ``route``: rejected if the body is not a JSON object, startup if it has a ``start``, otherwise event."""
    return (
        _with_parsed_log(logs, "start: variant")
        .withColumn("route", _route())
        .drop("log")
    )


def route_with_device(logs: DataFrame) -> DataFrame:
    """Like ``route_logs``, but also extract ``mid`` and ``ts`` in the same parse. Unparseable values are null."""
    parsed = _with_parsed_log(logs, _ROUTING_SCHEMA)
    return parsed.select(
        *logs.columns, _route().alias("route"), "log.common.mid", _parse_event_time()
    )


def parse_startups(logs: DataFrame) -> DataFrame:
    """Return startup logs with the ``common`` fields as strings, ``ts``, and a ``reason`` for invalid records."""
    schema = f"start: variant, ts: variant, common: {LOG_COMMON_SCHEMA.simpleString()}"
    parsed = _with_parsed_log(logs, schema).where(_is_startup())
    reason = F.when(F.col("mid").isNull(), "no device id").when(
        F.col("ts").isNull(), "no readable ts"
    )
    return parsed.select(*logs.columns, "log.common.*", _parse_event_time()).withColumn(
        "reason", reason
    )


def parse_page_views(logs: DataFrame) -> DataFrame:
    """Return deduplicated events with a device ID, timestamp and page ID. An unparseable ``stay_ms`` is null."""
    schema = f"{_ROUTING_SCHEMA}, page: struct<page_id: string, stay_ms: variant>"
    events = _with_parsed_log(logs, schema).where(_route() == EVENT)
    dwell_time = json.parse_unsigned_int(F.col("log.page.stay_ms"), STAY_DIGITS).alias(
        "stay_ms"
    )
    views = events.select(
        "seq", "log.common.mid", _parse_event_time(), "log.page.page_id", dwell_time
    )
    key_cols = ["mid", "ts", "page_id"]
    return first_per_key(views.dropna(subset=key_cols), *key_cols)


def with_log_day_and_hour(startups: DataFrame) -> DataFrame:
    """Add ``log_date`` and ``log_hour`` labels derived from the device timestamp."""
    ts = F.col("ts")
    return startups.withColumns(
        {
            "log_date": format_date(millis_to_date(ts)),
            "log_hour": hour_label(millis_to_hour(ts)),
        }
    )


def filter_valid_startups(startups: DataFrame) -> DataFrame:
    """Keep startups with a device ID and timestamp, and derive ``day`` and ``hour`` from the device timestamp."""
    ts = F.col("ts")
    valid_startups = startups.where(F.col("mid").isNotNull() & ts.isNotNull())
    return valid_startups.withColumns(
        {"day": millis_to_date(ts), "hour": millis_to_hour(ts)}
    )


def first_startups(startups: DataFrame) -> DataFrame:
    """Return the first valid startup per device and day, in delivery order."""
    return first_per_key(filter_valid_startups(startups), "day", "mid")


def _with_parsed_log(logs: DataFrame, schema: str) -> DataFrame:
    return json.with_parsed_column(
        ensure_parallelism(logs), "log", json.parse_object(F.col("body"), schema)
    )


def _route() -> Column:
    return (
        F.when(F.col("log").isNull(), REJECTED)
        .when(_is_startup(), STARTUP)
        .otherwise(EVENT)
    )


def _parse_event_time() -> Column:
    return json.parse_unsigned_int(F.col("log.ts"), CLOCK_DIGITS).alias("ts")


def _is_startup() -> Column:
    start = F.col("log.start")
    return json.is_object(start) | (json.text(start) != "")
