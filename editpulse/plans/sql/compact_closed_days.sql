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
)
SELECT DATE '1970-01-01' + CAST(floor(epoch(dt) / 86400) AS INTEGER) AS date, *
FROM rolled
WHERE DATE '1970-01-01' + CAST(floor(epoch(dt) / 86400) AS INTEGER)
      < (SELECT max(DATE '1970-01-01' + CAST(floor(epoch(window_start) / 86400) AS INTEGER)) FROM window_partials)
