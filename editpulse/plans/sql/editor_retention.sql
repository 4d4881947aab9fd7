WITH f AS (
  SELECT v->>'user' AS "user", CAST(v->>'timestamp' AS BIGINT) // 86400 AS d
  FROM (SELECT CAST(decode(value) AS VARCHAR) AS v FROM topic_records WHERE value IS NOT NULL)
  WHERE json_valid(v) AND json_type(v) = 'OBJECT' AND coalesce(v->>'user', '') <> '' AND coalesce(v->>'bot', 'false') <> 'true'
    AND coalesce(lower(v->'meta'->>'domain'), '') <> 'canary' AND CAST(v->>'timestamp' AS BIGINT) > 0
), c AS (
  SELECT "user", min(d) AS first FROM f GROUP BY "user"
), n AS (
  SELECT first, count(*) AS everyone FROM c GROUP BY first
)
SELECT DATE '1970-01-01' + CAST(first AS INTEGER) AS cohort, CAST(d - first AS INTEGER) AS day, count(DISTINCT "user") AS editors,
       count(DISTINCT "user") / any_value(everyone) AS share
FROM f JOIN c USING ("user") JOIN n USING (first) GROUP BY first, d
