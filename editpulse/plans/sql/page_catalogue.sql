WITH f AS (
  SELECT coalesce(v->>'server_name', '') AS server_name, coalesce(v->>'title', '') AS title, coalesce(v->>'user', '') AS "user",
         CAST(v->'revision'->>'new' AS BIGINT) AS revision, coalesce(CAST(v->>'timestamp' AS BIGINT), 0) AS t,
         coalesce(CAST(v->'length'->>'new' AS BIGINT), 0) AS size, v->>'log_action' AS action
  FROM (SELECT CAST(decode(value) AS VARCHAR) AS v FROM topic_records WHERE value IS NOT NULL)
  WHERE json_valid(v) AND json_type(v) = 'OBJECT' AND coalesce(lower(v->'meta'->>'domain'), '') <> 'canary'
), p AS (
  SELECT server_name, title, max(revision) AS revision, count(DISTINCT revision) AS revisions,
         max(t) FILTER (action = 'delete') AS gone, max(t) FILTER (action = 'restore') AS back
  FROM f GROUP BY ALL HAVING max(revision) IS NOT NULL
)
SELECT server_name, title, revision, to_timestamp(max(t)) AS changed_at, max("user") AS "user", max(size) AS size, any_value(revisions) AS revisions,
       coalesce(any_value(gone) > max(t) AND any_value(gone) > coalesce(any_value(back), -1), false) AS deleted
FROM f JOIN p USING (server_name, title, revision) GROUP BY ALL
