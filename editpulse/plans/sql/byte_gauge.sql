WITH series AS (
    SELECT dt,
           CAST(coalesce(sum("count"), 0) AS BIGINT) AS total,
           CAST(coalesce(sum(changeCountByHumans), 0) AS BIGINT) AS total_human,
           CAST(coalesce(sum(changeCountByBots), 0) AS BIGINT) AS total_bot,
           CAST(sum(bytesChangedCount) AS BIGINT) AS bytes
    FROM metric_docs GROUP BY dt
)
, last AS (
    SELECT max(dt) AS time, CAST(arg_max(bytes, dt) AS DOUBLE) AS average
    FROM series WHERE bytes IS NOT NULL
)
SELECT time, average, CAST(CASE WHEN average >= 1000000000 THEN 3 WHEN average >= 1000000 THEN 2 WHEN average >= 1000 THEN 1 ELSE 0 END AS INTEGER) AS band
FROM last WHERE time IS NOT NULL
