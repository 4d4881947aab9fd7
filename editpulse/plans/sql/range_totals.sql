SELECT CAST(count(DISTINCT dt) AS BIGINT) AS minutes,
       CAST(coalesce(sum("count"), 0) AS BIGINT) AS total,
       CAST(coalesce(sum(changeCountByHumans), 0) AS BIGINT) AS total_human,
       CAST(coalesce(sum(changeCountByBots), 0) AS BIGINT) AS total_bot,
       CAST(coalesce(sum(bytesChangedCount), 0) AS BIGINT) AS bytes
FROM metric_docs
