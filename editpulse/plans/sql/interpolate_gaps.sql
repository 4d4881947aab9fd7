WITH series AS (
    SELECT dt,
           CAST(coalesce(sum("count"), 0) AS BIGINT) AS total,
           CAST(coalesce(sum(changeCountByHumans), 0) AS BIGINT) AS total_human,
           CAST(coalesce(sum(changeCountByBots), 0) AS BIGINT) AS total_bot,
           CAST(sum(bytesChangedCount) AS BIGINT) AS bytes
    FROM metric_docs GROUP BY dt
)
, nxt AS (
    SELECT dt, total, total_human, total_bot,
           lead(dt) OVER w AS ndt, lead(total) OVER w AS nt,
           lead(total_human) OVER w AS nh, lead(total_bot) OVER w AS nb
    FROM series WINDOW w AS (ORDER BY dt)
),
gaps AS (
    SELECT dt, ndt, total, total_human, total_bot, nt, nh, nb,
           unnest(generate_series(dt + INTERVAL 1 MINUTE, ndt - INTERVAL 1 MINUTE, INTERVAL 1 MINUTE)) AS m
    FROM nxt WHERE ndt IS NOT NULL AND ndt - dt > INTERVAL 1 MINUTE
)
SELECT dt AS time, CAST(total AS DOUBLE) AS total, CAST(total_human AS DOUBLE) AS total_human,
       CAST(total_bot AS DOUBLE) AS total_bot, false AS filled
FROM series
UNION ALL
SELECT m AS time,
       total + (nt - total) * (epoch(m) - epoch(dt)) / (epoch(ndt) - epoch(dt)),
       total_human + (nh - total_human) * (epoch(m) - epoch(dt)) / (epoch(ndt) - epoch(dt)),
       total_bot + (nb - total_bot) * (epoch(m) - epoch(dt)) / (epoch(ndt) - epoch(dt)),
       true
FROM gaps
