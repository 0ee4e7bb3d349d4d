WITH openings AS (
    FROM user_info WINDOW in_order AS (PARTITION BY id ORDER BY seq)
    QUALIFY row_number() OVER in_order = 1 OR user_level IS DISTINCT FROM lag(user_level) OVER in_order
         OR birthday IS DISTINCT FROM lag(birthday) OVER in_order OR gender IS DISTINCT FROM lag(gender) OVER in_order
)
SELECT id, (row_number() OVER in_order)::INTEGER AS version_no, user_level, birthday, gender, arrived_at AS valid_from,
       lead(arrived_at) OVER in_order AS valid_to, lead(seq) OVER in_order IS NULL AS is_current
FROM openings WINDOW in_order AS (PARTITION BY id ORDER BY seq)
