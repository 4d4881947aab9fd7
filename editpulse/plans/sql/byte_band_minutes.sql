WITH series AS (
    SELECT dt,
           CAST(coalesce(sum("count"), 0) AS BIGINT) AS total,
           CAST(coalesce(sum(changeCountByHumans), 0) AS BIGINT) AS total_human,
           CAST(coalesce(sum(changeCountByBots), 0) AS BIGINT) AS total_bot,
           CAST(sum(bytesChangedCount) AS BIGINT) AS bytes
    FROM metric_docs GROUP BY dt
)
SELECT CAST(CASE WHEN bytes >= 1000000000 THEN 3 WHEN bytes >= 1000000 THEN 2 WHEN bytes >= 1000 THEN 1 ELSE 0 END AS INTEGER) AS band, CAST(count(*) AS BIGINT) AS minutes
FROM series WHERE bytes IS NOT NULL GROUP BY 1
