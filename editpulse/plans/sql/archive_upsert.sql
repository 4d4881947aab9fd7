WITH facts AS (
    SELECT coalesce("timestamp", 0) AS secs,
           coalesce(bot, false) AS bot,
           replace(coalesce(server_name, ''), '.', '_') AS domain,
           abs(coalesce(length.new, 0) - coalesce(length.old, 0)) AS bytes
    FROM change_archive
    WHERE lower(meta.domain) IS DISTINCT FROM 'canary'
),
per_domain AS (
    SELECT secs - (secs % 60) AS m, domain, count(*) AS n,
           count(*) FILTER (WHERE bot) AS bots, sum(bytes) AS bytes
    FROM facts GROUP BY 1, 2
),
delta AS (
    SELECT to_timestamp(m) AS dt,
           CAST(sum(n) AS BIGINT) AS change_count,
           CAST(sum(n) - sum(bots) AS BIGINT) AS human_count,
           CAST(sum(bots) AS BIGINT) AS bot_count,
           CAST(sum(bytes) AS BIGINT) AS bytes_changed,
           map_from_entries(list({'key': domain, 'value': CAST(n AS BIGINT)} ORDER BY domain)) AS domain_count
    FROM per_domain GROUP BY m
)
, existing_entries AS (
    SELECT dt, e.key AS k, e.value AS v
    FROM (SELECT dt, unnest(map_entries(domainCount)) AS e FROM metric_docs WHERE domainCount IS NOT NULL)
),
all_entries AS (
    SELECT dt, k, v FROM existing_entries
    UNION ALL
    SELECT dt, e.key, e.value FROM (SELECT dt, unnest(map_entries(domain_count)) AS e FROM delta)
),
maps AS (
    SELECT dt, map_from_entries(list({'key': k, 'value': CAST(v AS BIGINT)} ORDER BY k)) AS m
    FROM (SELECT dt, k, sum(v) AS v FROM all_entries GROUP BY dt, k) GROUP BY dt
),
counters AS (
    SELECT dt, sum(c) AS c, sum(b) AS b, sum(h) AS h, sum(o) AS o FROM (
        SELECT dt, coalesce("count", 0) AS c, coalesce(bytesChangedCount, 0) AS b,
               coalesce(changeCountByHumans, 0) AS h, coalesce(changeCountByBots, 0) AS o
        FROM metric_docs
        UNION ALL
        SELECT dt, change_count, bytes_changed, human_count, bot_count FROM delta
    ) GROUP BY dt
)
SELECT c.dt, CAST(c.c AS BIGINT) AS "count", coalesce(m.m, MAP {}) AS domainCount,
       CAST(c.b AS BIGINT) AS bytesChangedCount, CAST(c.h AS BIGINT) AS changeCountByHumans,
       CAST(c.o AS BIGINT) AS changeCountByBots
FROM counters c LEFT JOIN maps m USING (dt)
