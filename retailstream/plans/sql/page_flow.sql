WITH events AS (
    SELECT seq, log ->> '/common/mid' AS mid, log ->> '/page/page_id' AS page_id,
           try_cast(regexp_extract(log ->> '/ts', '^[0-9]{1,13}\z') AS BIGINT) AS ts,
           try_cast(regexp_extract(log ->> '/page/stay_ms', '^[0-9]{1,9}\z') AS BIGINT) AS stay
    FROM $routed_logs WHERE route = 'event'
), page_views AS (
    FROM events WHERE mid IS NOT NULL AND page_id IS NOT NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY mid, ts, page_id ORDER BY seq) = 1
), steps AS (
    SELECT *, CASE WHEN lead(ts) OVER visit - ts <= 1800000 THEN lead(page_id) OVER visit END AS next_page_id
    FROM page_views WINDOW visit AS (PARTITION BY mid ORDER BY ts, seq)
)
SELECT strftime(epoch_ms(ts), '%Y-%m-%d') AS log_date, page_id, next_page_id, count(*) AS views,
       count(DISTINCT mid) AS devices, coalesce(sum(stay), 0)::BIGINT AS stay_ms
FROM steps GROUP BY ALL
