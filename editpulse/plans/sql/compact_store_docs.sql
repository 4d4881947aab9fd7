-- One document per minute: non-null fields summed, maps added, the smallest id kept.
WITH entries AS (
    SELECT dt, e.key AS k, e.value AS v
    FROM (SELECT dt, unnest(map_entries(domainCount)) AS e FROM metric_docs WHERE domainCount IS NOT NULL)
),
maps AS (
    SELECT dt, map_from_entries(list({'key': k, 'value': CAST(v AS BIGINT)} ORDER BY k)) AS m
    FROM (SELECT dt, k, sum(v) AS v FROM entries GROUP BY dt, k) GROUP BY dt
),
sums AS (
    SELECT dt, min(doc_id) AS doc_id,
           CAST(sum("count") AS BIGINT) AS "count",
           CAST(sum(bytesChangedCount) AS BIGINT) AS bytesChangedCount,
           CAST(sum(changeCountByHumans) AS BIGINT) AS changeCountByHumans,
           CAST(sum(changeCountByBots) AS BIGINT) AS changeCountByBots,
           count(domainCount) AS maps
    FROM metric_docs GROUP BY dt
)
SELECT doc_id, s.dt, "count",
       CASE WHEN s.maps = 0 THEN NULL ELSE coalesce(m.m, MAP {}) END AS domainCount,
       bytesChangedCount, changeCountByHumans, changeCountByBots
FROM sums s LEFT JOIN maps m USING (dt)
