WITH b AS (SELECT min(dt) AS lo, max(dt) AS hi FROM metric_docs),
cand AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 MINUTE)) AS time FROM b)
SELECT time FROM cand WHERE time NOT IN (SELECT dt FROM metric_docs)
