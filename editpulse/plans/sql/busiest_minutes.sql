WITH series AS (
    SELECT dt,
           CAST(coalesce(sum("count"), 0) AS BIGINT) AS total,
           CAST(coalesce(sum(changeCountByHumans), 0) AS BIGINT) AS total_human,
           CAST(coalesce(sum(changeCountByBots), 0) AS BIGINT) AS total_bot,
           CAST(sum(bytesChangedCount) AS BIGINT) AS bytes
    FROM metric_docs GROUP BY dt
)
, ranked AS (SELECT dt, total, row_number() OVER (ORDER BY total DESC, dt) AS rank FROM series)
SELECT CAST(rank AS INTEGER) AS rank, dt AS time, total FROM ranked WHERE rank <= 10
