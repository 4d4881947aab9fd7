SELECT dt, CAST(count(*) AS BIGINT) AS docs, CAST(coalesce(sum("count"), 0) AS BIGINT) AS total
FROM metric_docs GROUP BY dt HAVING count(*) >= 2
