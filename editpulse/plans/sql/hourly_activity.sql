WITH series AS (
    SELECT dt,
           CAST(coalesce(sum("count"), 0) AS BIGINT) AS total,
           CAST(coalesce(sum(changeCountByHumans), 0) AS BIGINT) AS total_human,
           CAST(coalesce(sum(changeCountByBots), 0) AS BIGINT) AS total_bot,
           CAST(sum(bytesChangedCount) AS BIGINT) AS bytes
    FROM metric_docs GROUP BY dt
)
SELECT to_timestamp(epoch(dt) - (CAST(epoch(dt) AS BIGINT) % 3600)) AS hour,
       CAST(count(*) AS BIGINT) AS minutes,
       CAST(sum(total) AS BIGINT) AS total,
       CAST(sum(total_human) AS BIGINT) AS total_human,
       CAST(sum(total_bot) AS BIGINT) AS total_bot,
       CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes
FROM series GROUP BY 1
