WITH series AS (
    SELECT dt,
           CAST(coalesce(sum("count"), 0) AS BIGINT) AS total,
           CAST(coalesce(sum(changeCountByHumans), 0) AS BIGINT) AS total_human,
           CAST(coalesce(sum(changeCountByBots), 0) AS BIGINT) AS total_bot,
           CAST(sum(bytesChangedCount) AS BIGINT) AS bytes
    FROM metric_docs GROUP BY dt
)
SELECT dt AS time, total_human AS human, total_bot AS bot,
       CASE WHEN total_human + total_bot = 0 THEN NULL
            ELSE CAST(total_bot AS DOUBLE) / (total_human + total_bot) END AS bot_share
FROM series
