WITH f AS (
  SELECT DISTINCT v->>'user' AS "user", replace(coalesce(v->>'server_name', ''), '.', '_') AS domain
  FROM (SELECT CAST(decode(value) AS VARCHAR) AS v FROM topic_records WHERE value IS NOT NULL)
  WHERE json_valid(v) AND json_type(v) = 'OBJECT' AND coalesce(v->>'user', '') <> '' AND coalesce(v->>'bot', 'false') <> 'true'
    AND coalesce(lower(v->'meta'->>'domain'), '') <> 'canary'
), n AS (
  SELECT domain, count(*) AS editors FROM f GROUP BY domain
), p AS (
  SELECT a.domain AS domain_a, b.domain AS domain_b, count(*) AS shared
  FROM f a JOIN f b ON a."user" = b."user" AND a.domain < b.domain GROUP BY ALL
)
SELECT domain_a, domain_b, shared, shared / (x.editors + y.editors - shared) AS similarity
FROM p JOIN n x ON x.domain = domain_a JOIN n y ON y.domain = domain_b
