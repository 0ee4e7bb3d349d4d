SELECT log_date, facet, segment, count(*) AS devices, count(*) / any_value(dau) AS share
FROM (
    SELECT log_date, dau, unnest(['ch', 'ar', 'ba', 'os', 'vc']) AS facet, unnest([ch, ar, ba, os, vc]) AS segment
    FROM (SELECT *, count(*) OVER (PARTITION BY log_date) AS dau FROM $first_startups)
)
GROUP BY log_date, facet, segment
