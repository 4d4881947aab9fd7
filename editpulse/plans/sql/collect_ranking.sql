WITH entries AS (
    SELECT dt, e.key AS domain, e.value AS n
    FROM (SELECT dt, unnest(map_entries(domainCount)) AS e FROM metric_docs WHERE domainCount IS NOT NULL)
),
totals AS (
    SELECT domain, CAST(sum(n) AS BIGINT) AS total FROM entries GROUP BY domain
)
SELECT list({'domain': domain, 'total': total} ORDER BY total DESC, domain) AS ranking
FROM totals HAVING count(*) > 0
