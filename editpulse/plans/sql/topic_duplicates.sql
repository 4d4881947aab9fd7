WITH recs AS (
    SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", value
    FROM topic_records WHERE value IS NOT NULL
)
SELECT topic,
       arg_min("partition", ("partition", "offset")) AS first_partition,
       arg_min("offset", ("partition", "offset")) AS first_offset,
       CAST(count(*) AS BIGINT) AS copies
FROM recs GROUP BY topic, value
HAVING count(*) >= 2
