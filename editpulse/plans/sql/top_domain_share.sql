WITH entries AS (
    SELECT dt, e.key AS domain, e.value AS n
    FROM (SELECT dt, unnest(map_entries(domainCount)) AS e FROM metric_docs WHERE domainCount IS NOT NULL)
),
totals AS (
    SELECT domain, CAST(sum(n) AS BIGINT) AS total FROM entries GROUP BY domain
)
, per AS (SELECT dt, domain, sum(n) AS n FROM entries GROUP BY dt, domain),
best AS (
    SELECT dt, domain, n, sum(n) OVER (PARTITION BY dt) AS total,
           row_number() OVER (PARTITION BY dt ORDER BY n DESC, domain) AS r
    FROM per
)
SELECT dt AS time, domain, CAST(n AS BIGINT) AS changes,
       CASE WHEN total = 0 THEN NULL ELSE CAST(n AS DOUBLE) / total END AS share
FROM best WHERE r = 1
