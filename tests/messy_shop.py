"""Generate a small retail dataset covering the edge cases that the feeds allow.

It includes duplicate keys, null values, and arrival times clustered around window, hour and day boundaries.
All data, including the malformed JSON, is synthetic.
"""

import functools
import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from retailstream.schemas import DIMENSIONS, get_primary_key

EPOCH = datetime(1970, 1, 1)
SHOP_START_TIME = datetime(2025, 3, 2)
BURST_START_TIMES = [
    datetime(2025, 3, 9, 2, 29, 50),
    datetime(2025, 3, 17, 23, 59, 45),
    datetime(2025, 3, 18, 11, 59, 45),
    datetime(2025, 3, 18, 19, 59, 45),
    datetime(2025, 3, 18, 23, 59, 45),
    datetime(2025, 3, 25, 8),
]
BOUNDARY_DELAY_SECONDS = [3, 24, 24.000001, 60, 60.000001, 600, 600.000001, 4200, 86400]
EDGE_CASE_NAMES = [
    "Desk LAMP",
    "clamp",
    "lämp",
    'say "hi", \\ then\nlamp\r\u2028',
    "台灯 💡 ",
    "",
    "x" * 40_000 + "Lamp",
]
BIG_ID = 2**63 - 2

EDGE_CASE_LOGS = [
    None,
    "",
    "42",
    "[]",
    '"start"',
    '{"start":{},"common":{"mid":"cut off"',
    '{"start":{},"common":{"mid":"trailing"},"ts":1} x',
    '{"start":{}}{"start":{}}',
    '{"start":{}},{"start":{}}',
    '{"start":{}}]',
    "{'start':{}}",
    '{"start":null,"ts":1}',
    '{"start":"","ts":1}',
    '{"Start":{},"page":{"start":{}},"note":"\\"start\\":{}"}',
    ' \n{ "ts" : "1742299200000", "\\u0073tart" : 0, "common" : { "mid" : "\\u4e2d ", "uid" : 77 } }\t',
    '{"start":{},"ts":1742299200000}',
    '{"start":[],"common":"{\\"mid\\":\\"text\\"}","ts":5}',
    '{"start":{},"common":{"mid":null,"MID":"case"},"ts":5}',
    *(
        f'{{"start":{{}},"common":{{"mid":""}},"ts":{ts}}}'
        for ts in ("0", "-5", "1.0", '"1\\n"', "1742299200000000")
    ),
]
EDGE_CASE_CHANGES = [
    None,
    "",
    "[]",
    '{"table":"user_info","type":"insert","data":{"id":',
    '{"table":"user_info","type":"insert","data":{"id":900}} x',
    '{"table":"user_info","data":{"id":901}}',
    '{"table":"user_info","type":7,"data":[{"id":902}]}',
    '{"table":"USER_INFO","type":"insert","data":{"id":903,"ID":true}}',
    '{"table":"user_info","type":"ALTER","data":null}',
    '{"table":"user_info","type":"bootstrap-start","data":{}}',
    '{"table":"user_info","type":"insert","data":"{\\"id\\":904}"}',
    '{"table":"user_info","type":"Delete","data":{"id":905}}',
    '{"table":"user_info","type":"INSERT","data":[{},null,3,"{\\"id\\":906}",[{"id":1}],{"id":"907"},{"nick":[1]}]}',
    '{"table":"order_info","type":"bootstrap-insert","data":{"id":908,"order_status":"paid"}}',
    '{"table":"order\\u005finfo","type":"Insert","data":{"id":"9223372036854775808","create_time":"2025-03-18"}}',
    '{"table":"order_info","type":"insert","data":{"id":909.0,"user_id":" 1","create_time":"0000-00-00 00:00:00"}}',
    '{"table":"order_info","type":"insert","data":{"id":910,"user_id":1,"province_id":1,"final_total_amount":1,'
    '"original_total_amount":12345678.90,"create_time":"2025-02-30 10:00:00"}}',
    '{"table":"order_detail","type":"update","data":[{"id":"911","order_price":"1.005","sku_num":3},'
    '{"id":"n/a","order_price":-0.125,"sku_num":"1"},{"id":"","order_price":"1e3","sku_num":2}]}',
]


@functools.cache
def tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate the rows of each table in delivery order."""
    rng = random.Random(seed)
    orders, lines = _orders(rng)
    records = {**_dimensions(rng), "order_info": orders, "order_detail": lines}
    startups = _generate_startups(rng)
    feeds = {
        **records,
        "startup_log": startups,
        "app_log": _generate_logs(rng, startups),
        "cdc_feed": _generate_change_messages(rng, records),
    }
    sequenced_feeds = {
        name: _assign_sequence_numbers(rows) for name, rows in feeds.items()
    }
    duplicates = rng.sample(sequenced_feeds["startup_log"], 40)
    sequenced_feeds["startup_log"] = sorted(
        sequenced_feeds["startup_log"] + duplicates, key=lambda row: row["seq"]
    )
    flags = {2: True, 3: False, 4: None, 999: True}
    return sequenced_feeds | {
        "user_status": [
            {"user_id": user, "is_consumed": flag} for user, flag in flags.items()
        ]
    }


def _assign_sequence_numbers(rows: list[dict]) -> list[dict]:
    return [
        row | {"seq": 10 * index}
        for index, row in enumerate(sorted(rows, key=lambda row: row["arrived_at"]))
    ]


def _random_timestamp(rng: random.Random) -> datetime:
    return rng.choice(BURST_START_TIMES) + timedelta(seconds=rng.randrange(30))


def _random_delay(rng: random.Random, boundary_rate: float) -> timedelta:
    return timedelta(
        seconds=(
            rng.choice(BOUNDARY_DELAY_SECONDS)
            if rng.random() < boundary_rate
            else rng.randrange(3)
        )
    )


def _inject_nulls(rng: random.Random, null_rate: float, **values: object) -> dict:
    return {
        name: None if rng.random() < null_rate else value
        for name, value in values.items()
    }


def _dimensions(rng: random.Random) -> dict[str, list[dict]]:
    birthdays = [
        date(2025, 3, 31) - timedelta(days=days)
        for days in (-400, 21 * 365 - 1, 21 * 365, 31 * 365, 45_000)
    ]
    choices = {
        "user_info": {
            "user_level": ["1", "2 ", ""],
            "birthday": birthdays,
            "gender": ["F", "M", "f", "F "],
        },
        "sku_info": {
            "spu_id": range(10),
            "price": [Decimal("5.00"), Decimal("9.99")],
            "sku_name": EDGE_CASE_NAMES,
            "tm_id": range(15),
            "category3_id": range(6),
            "create_time": [SHOP_START_TIME],
        },
        "spu_info": {"spu_name": ["a", "b"]},
        "base_trademark": {"tm_name": ["Acme", "acme ", "Zed"]},
        "base_category3": {"name": ["c", "d"], "category2_id": [1, 2]},
        "base_province": {
            "name": ["North", "南"],
            "area_code": ["001", ""],
            "iso_code": ["XX-1"],
        },
    }
    sizes = dict(zip(DIMENSIONS, (40, 30, 9, 14, 5, 4)))
    feeds: dict[str, list[dict]] = {name: [] for name in DIMENSIONS}
    for name, size in sizes.items():
        for key in range(size):
            arrivals = [SHOP_START_TIME] * (rng.random() < 0.5) + [
                _random_timestamp(rng) + _random_delay(rng, 0.5)
            ]
            for arrived_at in arrivals + [
                _random_timestamp(rng)
                for _ in range(25 if key == 1 else rng.randrange(2))
            ]:
                values = _inject_nulls(
                    rng,
                    0.05,
                    **{
                        column: rng.choice(options)
                        for column, options in choices[name].items()
                    },
                )
                feeds[name].append(
                    {"arrived_at": arrived_at, get_primary_key(name): key} | values
                )
    return feeds


def _orders(rng: random.Random) -> tuple[list[dict], list[dict]]:
    orders, lines = [], []
    for order_id in [*range(120), BIG_ID]:
        created_at = _random_timestamp(rng)
        arrived_at = created_at + _random_delay(rng, 0.3) * rng.choice([1, 1, 1, -1])
        redelivered_at = arrived_at + _random_delay(rng, 0.9)
        original_total = Decimal(0)
        for _ in range(130 if order_id == 1 else rng.choice([0, 1, 2, 3, 3, 5])):
            price = Decimal(rng.choice(["0", "0", "0.01", "23", "9.99", "-2.50"]))
            quantity = rng.randint(1, 3)
            original_total += price * quantity
            line_values = {
                "order_id": order_id,
                "sku_id": rng.choice([1, rng.randrange(32), rng.randrange(32)]),
            }
            line_values |= {
                "order_price": price,
                "sku_name": rng.choice(EDGE_CASE_NAMES),
                "create_time": created_at + _random_delay(rng, 0.1),
            }
            line_id = BIG_ID - len(lines)
            line_arrived_at = arrived_at + _random_delay(rng, 0.2) * rng.choice([1, -1])
            lines.append(
                {
                    "arrived_at": line_arrived_at,
                    "id": line_id,
                    **_inject_nulls(rng, 0.02, sku_num=quantity, **line_values),
                }
            )
            if rng.random() < 0.25:
                line_redelivered_at = rng.choice(
                    [redelivered_at, line_arrived_at + _random_delay(rng, 0.7)]
                )
                corrected_values = _inject_nulls(
                    rng, 0.1, sku_num=quantity + 1, **line_values
                )
                lines.append(
                    {
                        "arrived_at": line_redelivered_at,
                        "id": line_id,
                        **corrected_values,
                    }
                )
        discount = (original_total * rng.choice([0, 1, 1]) / 3).quantize(
            Decimal("0.01")
        )
        order_values = {
            "province_id": rng.choice([0, 1, 2, 3, 1, 1, 9]),
            "order_status": "unpaid",
            "user_id": rng.choice([1, rng.randrange(43), rng.randrange(12)]),
            "final_total_amount": original_total - discount + rng.choice([5, 5, 5, 0]),
            "benefit_reduce_amount": discount,
            "original_total_amount": original_total,
            "feight_fee": Decimal(5),
            "expire_time": created_at + timedelta(minutes=15),
            "create_time": created_at,
            "operate_time": rng.choice([None, created_at]),
        }
        for delivery in [arrived_at, redelivered_at][
            : 2 if order_id == 1 else rng.choice([0, 1, 1, 1, 1, 1, 2, 2])
        ]:
            orders.append(
                {
                    "arrived_at": delivery,
                    "id": order_id,
                    **_inject_nulls(rng, 0.04, **order_values),
                }
            )
    return orders, lines


def _generate_startups(rng: random.Random) -> list[dict]:
    startups = []
    for _ in range(300):
        arrived_at = _random_timestamp(rng)
        lag_ms = rng.choice(
            [
                0,
                0,
                1_800_000,
                3_600_000,
                3_600_001,
                86_400_000,
                7 * 86_400_000,
                -365 * 86_400_000,
            ]
        )
        ts = (
            (arrived_at - EPOCH) // timedelta(milliseconds=1) - lag_ms
            if rng.random() < 0.97
            else rng.choice([-1, 0, 5])
        )
        values = _inject_nulls(
            rng,
            0.05,
            mid=rng.choice(
                ["dev-0"] * 8
                + ["", "DEV-0", "dev-0 "]
                + [f"dev-{n}" for n in range(1, 14)]
            ),
            uid=rng.choice([1, rng.randrange(60), rng.randrange(200)]),
            ts=ts,
            start_info=_inject_nulls(
                rng,
                0.1,
                entry=rng.choice(["icon", "push"]),
                loading_time=rng.randrange(5000),
            ),
            **{
                column: rng.choice(["a", "A", ""])
                for column in ("ar", "ba", "ch", "md", "os", "vc")
            },
        )
        startups.append({"arrived_at": arrived_at, **values})
    return startups


def _generate_logs(rng: random.Random, startups: list[dict]) -> list[dict]:
    bodies = list(EDGE_CASE_LOGS)
    for startup in startups:
        common = {name: startup[name] for name in ("mid", "uid", "ar", "ch", "os")}
        log_type = rng.choice(["start", "start", "page"])
        bodies.append(
            json.dumps(
                {"common": common, log_type: startup["start_info"], "ts": startup["ts"]}
            )
        )
    return [{"arrived_at": _random_timestamp(rng), "body": body} for body in bodies]


def _generate_change_messages(
    rng: random.Random, records: dict[str, list[dict]]
) -> list[dict]:
    """Generate CDC messages from the records. All dimension changes arrive before the first order."""
    payloads = [
        (_random_timestamp(rng), topic, payload)
        for payload in EDGE_CASE_CHANGES
        for topic in ("db_array", "db_object")
    ]
    for table, rows in records.items():
        for index, row in enumerate(rows):
            arrived_at = (
                SHOP_START_TIME + timedelta(seconds=index)
                if table in DIMENSIONS
                else row["arrived_at"]
            )
            record = {
                name: _to_cdc_value(value)
                for name, value in row.items()
                if name != "arrived_at"
            }
            changes = [(arrived_at, "insert", record)]
            for _ in range(rng.choice([0, 0, 1, 2])):
                status = (
                    {"order_status": rng.choice(["paid", "done", None])}
                    if table == "order_info"
                    else {}
                )
                changes.append(
                    (
                        arrived_at + _random_delay(rng, 0.5),
                        rng.choice(["update", "update", "delete"]),
                        record | status,
                    )
                )
            for timestamp, change_type, data in changes:
                if rng.random() < 0.5:
                    payloads.append(
                        (
                            timestamp,
                            "db_object",
                            json.dumps(
                                {"table": table, "type": change_type, "data": data}
                            ),
                        )
                    )
                    continue
                string_values = {
                    name: None if value is None else str(value)
                    for name, value in data.items()
                }
                elements = [string_values, string_values | {"sku_num": "7"}][
                    : rng.choice([1, 1, 2])
                ]
                message = {
                    "data": elements,
                    "type": change_type.upper(),
                    "table": table,
                }
                payloads.append((timestamp, "db_array", json.dumps(message)))
    return [
        {
            "arrived_at": timestamp,
            "topic": topic,
            "partition_id": rng.randrange(4),
            "payload": payload,
        }
        for timestamp, topic, payload in payloads
    ]


def _to_cdc_value(value: object) -> object:
    match value:
        case datetime():
            return f"{value:%Y-%m-%d %H:%M:%S}"
        case date():
            return str(value)
        case Decimal():
            return float(value)
    return value
