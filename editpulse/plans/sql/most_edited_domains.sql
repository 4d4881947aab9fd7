WITH entries AS (
    SELECT dt, e.key AS domain, e.value AS n
    FROM (SELECT dt, unnest(map_entries(domainCount)) AS e FROM metric_docs WHERE domainCount IS NOT NULL)
),
totals AS (
    SELECT domain, CAST(sum(n) AS BIGINT) AS total FROM entries GROUP BY domain
)
, ranked AS (
    SELECT domain, total, row_number() OVER (ORDER BY total DESC, domain) AS rank FROM totals
)
SELECT CAST(rank AS INTEGER) AS rank, domain, total FROM ranked WHERE rank <= 10
