WITH p AS (
    SELECT DISTINCT ON (writer_id, batch_id, window_start) * FROM window_partials
),
entries AS (
    SELECT dt, replace(e.key, '.', '_') AS k, e.value AS v
    FROM (SELECT dt, unnest(map_entries(domain_count)) AS e FROM p)
),
maps AS (
    SELECT dt, map_from_entries(list({'key': k, 'value': CAST(v AS BIGINT)} ORDER BY k)) AS m
    FROM (SELECT dt, k, sum(v) AS v FROM entries GROUP BY dt, k) GROUP BY dt
),
rolled AS (
    SELECT s.dt, change_count, human_count, bot_count, bytes_changed, coalesce(m.m, MAP {}) AS domain_count
    FROM (SELECT dt, CAST(sum(change_count) AS BIGINT) AS change_count,
                 CAST(sum(human_count) AS BIGINT) AS human_count,
                 CAST(sum(bot_count) AS BIGINT) AS bot_count,
                 CAST(sum(bytes_changed) AS BIGINT) AS bytes_changed
          FROM p GROUP BY dt) s
    LEFT JOIN maps m USING (dt)
), delta AS (SELECT * FROM rolled)
, existing_entries AS (
    SELECT dt, e.key AS k, e.value AS v
    FROM (SELECT dt, unnest(map_entries(domainCount)) AS e FROM metric_docs WHERE domainCount IS NOT NULL)
),
all_entries AS (
    SELECT dt, k, v FROM existing_entries
    UNION ALL
    SELECT dt, e.key, e.value FROM (SELECT dt, unnest(map_entries(domain_count)) AS e FROM delta)
),
umaps AS (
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
FROM counters c LEFT JOIN umaps m USING (dt)
