-- Per UTC hour and change type: kept changes, bytes changed and the type's share of the hour.
WITH recs AS (
    SELECT DISTINCT ON (topic, "partition", "offset") decode(value) AS v FROM topic_records
),
ok AS (
    SELECT v FROM recs WHERE v IS NOT NULL AND json_valid(v) AND json_type(v::JSON) = 'OBJECT'
),
facts AS (
    SELECT coalesce(TRY_CAST(json_extract(v, '$.timestamp') AS BIGINT), 0) AS secs,
           coalesce(json_extract_string(v, '$.type'), '') AS type,
           abs(coalesce(TRY_CAST(json_extract(v, '$.length.new') AS BIGINT), 0)
               - coalesce(TRY_CAST(json_extract(v, '$.length.old') AS BIGINT), 0)) AS bytes
    FROM ok
    WHERE lower(json_extract_string(v, '$.meta.domain')) IS DISTINCT FROM 'canary'
),
per AS (
    SELECT to_timestamp(secs - (secs % 3600)) AS hour, type,
           count(*) AS changes, sum(bytes) AS bytes_changed
    FROM facts GROUP BY 1, 2
)
SELECT hour, type, CAST(changes AS BIGINT) AS changes, CAST(bytes_changed AS BIGINT) AS bytes_changed,
       CAST(changes AS DOUBLE) / sum(changes) OVER (PARTITION BY hour) AS share
FROM per
