WITH series AS (
    SELECT dt,
           CAST(coalesce(sum("count"), 0) AS BIGINT) AS total,
           CAST(coalesce(sum(changeCountByHumans), 0) AS BIGINT) AS total_human,
           CAST(coalesce(sum(changeCountByBots), 0) AS BIGINT) AS total_bot,
           CAST(sum(bytesChangedCount) AS BIGINT) AS bytes
    FROM metric_docs GROUP BY dt
)
, ends AS (
    SELECT max(dt) AS time,
           arg_max(total, dt) AS lt, arg_max(total_human, dt) AS lh, arg_max(total_bot, dt) AS lb,
           arg_min(total, dt) AS ft, arg_min(total_human, dt) AS fh, arg_min(total_bot, dt) AS fb
    FROM series
)
SELECT time, lt AS total, lh AS total_human, lb AS total_bot,
       CASE WHEN ft = 0 THEN NULL ELSE 100.0 * (lt - ft) / ft END AS total_pct,
       CASE WHEN fh = 0 THEN NULL ELSE 100.0 * (lh - fh) / fh END AS human_pct,
       CASE WHEN fb = 0 THEN NULL ELSE 100.0 * (lb - fb) / fb END AS bot_pct
FROM ends WHERE time IS NOT NULL
