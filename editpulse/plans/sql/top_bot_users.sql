-- Per UTC day, the ten users with the most bot-flagged changes.
WITH recs AS (
    SELECT DISTINCT ON (topic, "partition", "offset") decode(value) AS v FROM topic_records
),
ok AS (
    SELECT v FROM recs WHERE v IS NOT NULL AND json_valid(v) AND json_type(v::JSON) = 'OBJECT'
),
bots AS (
    SELECT DATE '1970-01-01' + CAST(floor(coalesce(TRY_CAST(json_extract(v, '$.timestamp') AS BIGINT), 0) / 86400) AS INTEGER) AS day,
           coalesce(json_extract_string(v, '$.user'), '') AS "user"
    FROM ok
    WHERE coalesce(TRY_CAST(json_extract(v, '$.bot') AS BOOLEAN), false)
      AND lower(json_extract_string(v, '$.meta.domain')) IS DISTINCT FROM 'canary'
),
per AS (
    SELECT day, "user", count(*) AS changes, sum(count(*)) OVER (PARTITION BY day) AS total
    FROM bots GROUP BY day, "user"
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY day ORDER BY changes DESC, "user") AS rank FROM per
)
SELECT day, CAST(rank AS INTEGER) AS rank, "user", CAST(changes AS BIGINT) AS changes,
       CAST(changes AS DOUBLE) / total AS share
FROM ranked WHERE rank <= 10
