-- Every panel request answered over its own inclusive range.
WITH series AS (
    SELECT dt,
           CAST(coalesce(sum("count"), 0) AS BIGINT) AS total,
           CAST(coalesce(sum(changeCountByHumans), 0) AS BIGINT) AS total_human,
           CAST(coalesce(sum(changeCountByBots), 0) AS BIGINT) AS total_bot,
           CAST(sum(bytesChangedCount) AS BIGINT) AS bytes
    FROM metric_docs GROUP BY dt
),
req AS (
    SELECT request_id, panel, coalesce(top_k, 10) AS k,
           CASE WHEN range_from IS NULL AND range_to IS NULL THEN requested_at - INTERVAL 1 HOUR ELSE range_from END AS lo,
           CASE WHEN range_from IS NULL AND range_to IS NULL THEN requested_at ELSE range_to END AS hi
    FROM panel_requests
),
valid AS (SELECT * FROM req WHERE lo IS NOT NULL AND hi IS NOT NULL AND lo <= hi),
bvh AS (
    SELECT v.request_id, v.panel, s.dt AS time, s.total, s.total_human, s.total_bot
    FROM valid v JOIN series s ON s.dt BETWEEN v.lo AND v.hi
    WHERE v.panel = 'bots_vs_humans'
),
tc0 AS (
    SELECT v.request_id, v.panel, max(s.dt) AS time,
           arg_max(s.total, s.dt) AS lt, arg_max(s.total_human, s.dt) AS lh, arg_max(s.total_bot, s.dt) AS lb,
           arg_min(s.total, s.dt) AS ft, arg_min(s.total_human, s.dt) AS fh, arg_min(s.total_bot, s.dt) AS fb
    FROM valid v JOIN series s ON s.dt BETWEEN v.lo AND v.hi
    WHERE v.panel = 'total_changes'
    GROUP BY v.request_id, v.panel
),
bg0 AS (
    SELECT v.request_id, v.panel, max(s.dt) AS time, CAST(arg_max(s.bytes, s.dt) AS DOUBLE) AS average
    FROM valid v JOIN series s ON s.dt BETWEEN v.lo AND v.hi
    WHERE v.panel = 'byte_gauge' AND s.bytes IS NOT NULL
    GROUP BY v.request_id, v.panel
),
entries AS (
    SELECT dt, e.key AS domain, e.value AS n
    FROM (SELECT dt, unnest(map_entries(domainCount)) AS e FROM metric_docs WHERE domainCount IS NOT NULL)
),
med0 AS (
    SELECT v.request_id, v.panel, v.k, e.domain, CAST(sum(e.n) AS BIGINT) AS total
    FROM valid v JOIN entries e ON e.dt BETWEEN v.lo AND v.hi
    WHERE v.panel = 'most_edited_domains'
    GROUP BY v.request_id, v.panel, v.k, e.domain
),
med AS (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY total DESC, domain) AS rank FROM med0
)
SELECT request_id, panel, time, CAST(NULL AS INTEGER) AS rank, CAST(NULL AS VARCHAR) AS domain,
       total, total_human, total_bot, CAST(NULL AS DOUBLE) AS total_pct, CAST(NULL AS DOUBLE) AS human_pct,
       CAST(NULL AS DOUBLE) AS bot_pct, CAST(NULL AS DOUBLE) AS average, CAST(NULL AS INTEGER) AS band
FROM bvh
UNION ALL
SELECT request_id, panel, time, NULL, NULL, lt, lh, lb,
       CASE WHEN ft = 0 THEN NULL ELSE 100.0 * (lt - ft) / ft END,
       CASE WHEN fh = 0 THEN NULL ELSE 100.0 * (lh - fh) / fh END,
       CASE WHEN fb = 0 THEN NULL ELSE 100.0 * (lb - fb) / fb END,
       NULL, NULL
FROM tc0
UNION ALL
SELECT request_id, panel, time, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, average,
       CASE WHEN average >= 1000000000 THEN 3 WHEN average >= 1000000 THEN 2 WHEN average >= 1000 THEN 1 ELSE 0 END
FROM bg0
UNION ALL
SELECT request_id, panel, NULL, CAST(rank AS INTEGER), domain, total, NULL, NULL, NULL, NULL, NULL, NULL, NULL
FROM med WHERE rank <= k
