WITH entries AS (
    SELECT dt, e.key AS k, e.value AS v
    FROM (SELECT dt, unnest(map_entries(domainCount)) AS e FROM metric_docs WHERE domainCount IS NOT NULL)
),
maps AS (
    SELECT dt, map_from_entries(list({'key': k, 'value': CAST(v AS BIGINT)} ORDER BY k)) AS m
    FROM (SELECT dt, k, sum(v) AS v FROM entries GROUP BY dt, k) GROUP BY dt
),
sums AS (
    SELECT dt, CAST(count(*) AS BIGINT) AS doc_count,
           CAST(sum("count") AS BIGINT) AS change_count,
           CAST(sum(changeCountByHumans) AS BIGINT) AS human_count,
           CAST(sum(changeCountByBots) AS BIGINT) AS bot_count,
           CAST(sum(bytesChangedCount) AS BIGINT) AS bytes_changed,
           count(domainCount) AS maps
    FROM metric_docs GROUP BY dt
)
SELECT s.dt, doc_count, change_count, human_count, bot_count, bytes_changed,
       CASE WHEN s.maps = 0 THEN NULL ELSE coalesce(m.m, MAP {}) END AS domain_count
FROM sums s LEFT JOIN maps m USING (dt)
