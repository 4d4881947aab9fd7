WITH recs AS (
    SELECT DISTINCT topic, "partition", "offset" FROM topic_records
)
SELECT topic, "partition",
       min("offset") AS first_offset, max("offset") AS last_offset,
       CAST(count(*) AS BIGINT) AS records,
       CAST(max("offset") - min("offset") + 1 - count(*) AS BIGINT) AS missing
FROM recs GROUP BY topic, "partition"
