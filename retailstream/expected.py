"""Reference DuckDB queries over the input tables, giving each job's expected output with default parameters.

Each query is named after its job and stored in the ``sql`` folder next to it. The queries favour simplicity over
scalability, so that tests compare two independent implementations. ``$name`` expands to an entry of ``SQL_FRAGMENTS``.
"""

import inspect
from collections.abc import Callable
from pathlib import Path
from string import Template

SQL_FRAGMENTS = {
    "orders": "(FROM order_info QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1)",
    "lines": """(
        SELECT *, $gross AS gross FROM order_detail QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1
    )""",
    "gross": "coalesce(order_price::DECIMAL(30, 2) * sku_num, 0)",
    "users": "(FROM user_info QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1)",
    "skus": "(FROM sku_info QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1)",
    "spus": "(FROM spu_info QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1)",
    "categories": "(FROM base_category3 QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1)",
    "provinces": "(FROM base_province QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1)",
    "trademarks": "(FROM base_trademark QUALIFY row_number() OVER (PARTITION BY tm_id ORDER BY seq DESC) = 1)",
    "named_skus": """(
        SELECT k.*, named.* EXCLUDE (id)
        FROM $skus k LEFT JOIN (
            SELECT k.id, p.spu_name, t.tm_name, c.name AS category3_name
            FROM $skus k JOIN $spus p ON p.id = k.spu_id JOIN $trademarks t ON t.tm_id = k.tm_id
            JOIN $categories c ON c.id = k.category3_id
        ) named ON named.id = k.id
    )""",
    "orders_with_lines": """(
        SELECT o.*, l.line_count, l.sku_num
        FROM $orders o
        JOIN (SELECT order_id, count(*) AS line_count, sum(sku_num) AS sku_num FROM $lines GROUP BY order_id) l
          ON l.order_id = o.id
    )""",
    "sales": """(
        SELECT l.*, k.tm_id, k.category3_id, o.user_id, o.province_id, o.original_total_amount, o.final_total_amount
        FROM $lines l JOIN $orders o ON o.id = l.order_id JOIN $skus k ON k.id = l.sku_id
    )""",
    "sale_details": """(
        SELECT strftime(o.create_time, '%Y-%m-%d') AS dt, o.user_id, l.sku_id, u.gender AS user_gender,
               floor((o.create_time::DATE - u.birthday) / 365)::INTEGER AS user_age, u.user_level, k.sku_name,
               k.spu_id, k.tm_id AS sku_tm_id, c.category2_id AS sku_category2_id, k.category3_id AS sku_category3_id,
               c.name AS sku_category3_name, coalesce(sum(l.sku_num), 0)::BIGINT AS sku_num,
               count(DISTINCT o.id) AS order_count, sum(gross)::DOUBLE AS order_amount
        FROM $lines l JOIN $orders o ON o.id = l.order_id JOIN $users u ON u.id = o.user_id
        JOIN $skus k ON k.id = l.sku_id LEFT JOIN $categories c ON c.id = k.category3_id
        WHERE o.create_time IS NOT NULL GROUP BY ALL
    )""",
    # Allocates each order's paid amount across its lines in integer cents. Expects a relation named "kept".
    "allocated": """(
        WITH in_cents AS (
            SELECT *, (gross * 100)::HUGEINT AS g, (coalesce(original_total_amount, 0) * 100)::HUGEINT AS original,
                   (coalesce(final_total_amount, 0) * 100)::HUGEINT AS paid
            FROM kept
        ), plain AS (
            SELECT *, sum(g) OVER (PARTITION BY order_id ORDER BY seq) = original AS completes,
                   CASE WHEN original = 0 THEN 0
                        ELSE sign(g) * sign(paid) * sign(original)
                             * ((2 * abs(g * paid) + abs(original)) // (2 * abs(original))) END AS plain_cents
            FROM in_cents
        ), marked AS (
            SELECT *, plain_cents - plain_cents % 100 AS cut_cents,
                   completes AND count(*) FILTER (completes) OVER (PARTITION BY order_id ORDER BY seq) = 1 AS is_last
            FROM plain
        )
        SELECT *,
               CASE WHEN is_last THEN paid - sum(plain_cents) OVER so_far + plain_cents ELSE plain_cents END AS cents,
               CASE WHEN is_last THEN paid - sum(cut_cents) OVER so_far + cut_cents ELSE cut_cents END AS unit_cents
        FROM marked WINDOW so_far AS (PARTITION BY order_id ORDER BY seq)
    )""",
    "age_group": """CASE WHEN floor((DATE '2025-03-31' - birthday) / 365) <= 20 THEN '20岁及以下'
        WHEN floor((DATE '2025-03-31' - birthday) / 365) <= 30 THEN '21岁到 30 岁'
        WHEN birthday IS NOT NULL THEN '30岁及以上' END""",
    "gender_name": "CASE WHEN gender = 'F' THEN '女' ELSE '男' END",
    "startups": """(
        SELECT *, epoch_ms(ts)::DATE AS day, strftime(epoch_ms(ts), '%Y-%m-%d') AS log_date,
               strftime(epoch_ms(ts), '%H') AS log_hour
        FROM startup_log WHERE mid IS NOT NULL AND ts IS NOT NULL
    )""",
    "first_startups": "(FROM $startups QUALIFY row_number() OVER (PARTITION BY log_date, mid ORDER BY seq) = 1)",
    "hours": "(SELECT lpad(range::VARCHAR, 2, '0') AS hour_label FROM range(24))",
    "routed_logs": """(
        SELECT *, CASE WHEN json_type(log) IS DISTINCT FROM 'OBJECT' THEN 'rejected'
                       WHEN (log ->> '/start') <> '' THEN 'startup' ELSE 'event' END AS route
        FROM (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS log FROM app_log)
    )""",
    "parsed_startups": """(
        SELECT *, strftime(epoch_ms(ts), '%Y-%m-%d') AS log_date, strftime(epoch_ms(ts), '%H') AS log_hour,
               mid IS NOT NULL AND ts IS NOT NULL AS usable
        FROM (
            SELECT seq, log ->> '/common/mid' AS mid, log ->> '/common/uid' AS uid, log ->> '/common/ar' AS ar,
                   log ->> '/common/ba' AS ba, log ->> '/common/ch' AS ch, log ->> '/common/md' AS md,
                   log ->> '/common/os' AS os, log ->> '/common/vc' AS vc,
                   try_cast(regexp_extract(log ->> '/ts', '^[0-9]{1,13}\\z') AS BIGINT) AS ts
            FROM $routed_logs WHERE route = 'startup'
        )
    )""",
    "records": """(
        SELECT *, record ->> CASE WHEN source_table = 'base_trademark' THEN '/tm_id' ELSE '/id' END AS record_id
        FROM (
            SELECT * EXCLUDE (elements), unnest(elements) AS record,
                   (generate_subscripts(elements, 1) - 1)::INTEGER AS element_no
            FROM (
                SELECT seq, arrived_at, topic, message ->> '/table' AS source_table, message ->> '/type' AS change_type,
                       json_type(message, '/data') AS shape,
                       CASE WHEN json_type(message, '/data') = 'ARRAY' THEN json_extract(message, '$$.data[*]')
                            ELSE [json_extract(message, '/data')] END AS elements
                FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS message FROM cdc_feed)
                WHERE json_type(message, '/table') = 'VARCHAR' AND json_type(message, '/type') = 'VARCHAR'
            )
        )
        WHERE json_type(record) = 'OBJECT' AND len(json_keys(record)) > 0
    )""",
    "forwarded": """(
        FROM $records
        WHERE source_table IN $source_tables AND lower(change_type) <> 'delete'
          AND (source_table <> 'order_info' OR lower(change_type) = 'insert')
    )""",
    # CTEs whose final relation, "kept", contains the CDC order lines to allocate.
    "captured_sales": """typed AS MATERIALIZED (
        SELECT source_table, [seq, element_no] AS seq, arrived_at, record ->> '/tm_name' AS tm_name,
               record ->> '/name' AS name, record ->> '/create_time' AS written_time,
               try_cast(regexp_extract(record_id, $whole) AS BIGINT) AS id,
               try_cast(regexp_extract(record ->> '/order_id', $whole) AS BIGINT) AS order_id,
               try_cast(regexp_extract(record ->> '/sku_id', $whole) AS BIGINT) AS sku_id,
               try_cast(regexp_extract(record ->> '/sku_num', $whole) AS BIGINT) AS sku_num,
               try_cast(regexp_extract(record ->> '/user_id', $whole) AS BIGINT) AS user_id,
               try_cast(regexp_extract(record ->> '/province_id', $whole) AS BIGINT) AS province_id,
               try_cast(regexp_extract(record ->> '/tm_id', $whole) AS BIGINT) AS tm_id,
               try_cast(regexp_extract(record ->> '/order_price', $decimal) AS DECIMAL(16, 2)) AS order_price,
               try_cast(regexp_extract(record ->> '/original_total_amount', $decimal) AS DECIMAL(16, 2)) AS original,
               try_cast(regexp_extract(record ->> '/final_total_amount', $decimal) AS DECIMAL(16, 2)) AS paid,
               try_strptime(record ->> '/create_time', '%Y-%m-%d %H:%M:%S') AS create_time
        FROM $forwarded
    ), firsts AS (
        FROM typed WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY source_table, id ORDER BY seq) = 1
    ), lasts AS (
        FROM typed WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY source_table, id ORDER BY seq DESC) = 1
    ), kept AS (
        SELECT l.seq, l.order_id, l.gross, k.tm_id, o.create_time, o.original AS original_total_amount,
               o.paid AS final_total_amount, l.arrived_at, l.sku_num, o.province_id, o.written_time
        FROM (SELECT *, $gross AS gross FROM firsts WHERE source_table = 'order_detail') l
        JOIN firsts o ON o.source_table = 'order_info' AND o.id = l.order_id
        JOIN lasts k ON k.source_table = 'sku_info' AND k.id = l.sku_id
        JOIN lasts u ON u.source_table = 'user_info' AND u.id = o.user_id
        JOIN lasts p ON p.source_table = 'base_province' AND p.id = o.province_id
        WHERE abs(epoch_us(o.arrived_at) - epoch_us(l.arrived_at)) <= 24000000
    )""",
    "source_tables": """(
        'order_info', 'order_detail', 'user_info', 'sku_info', 'spu_info', 'base_trademark', 'base_category3',
        'base_province'
    )""",
    "whole": "'^-?[0-9]+\\z'",
    "decimal": "'^-?[0-9]+(\\.[0-9]+)?\\z'",
    "baskets": """(
        SELECT DISTINCT l.order_id, k.spu_id FROM $lines l JOIN $skus k ON k.id = l.sku_id
        WHERE l.order_id IS NOT NULL AND k.spu_id IS NOT NULL
    )""",
}


def has_expected_sql(job: Callable) -> bool:
    return _get_sql_path(job).exists()


def load_expected_sql(job: Callable) -> str:
    """Load an entry point's reference query with all fragments expanded."""
    return expand_fragments(_get_sql_path(job).read_text(encoding="utf-8"))


def expand_fragments(sql: str) -> str:
    template = Template(sql)
    return template.substitute(
        {
            name: expand_fragments(SQL_FRAGMENTS[name])
            for name in template.get_identifiers()
        }
    )


def _get_sql_path(job: Callable) -> Path:
    return Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
