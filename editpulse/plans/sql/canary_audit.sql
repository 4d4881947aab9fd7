WITH recs AS (
    SELECT DISTINCT ON (topic, "partition", "offset")
        topic, "partition", "offset", broker_time, decode(value) AS v
    FROM topic_records
),
ok AS (
    SELECT * FROM recs
    WHERE v IS NOT NULL AND json_valid(v) AND json_type(v::JSON) = 'OBJECT'
),
facts AS (
    SELECT topic, "partition", "offset", broker_time,
        TRY_CAST(json_extract(v, '$.timestamp') AS BIGINT) AS raw_secs,
        coalesce(TRY_CAST(json_extract(v, '$.timestamp') AS BIGINT), 0) AS secs,
        coalesce(TRY_CAST(json_extract(v, '$.bot') AS BOOLEAN), false) AS bot,
        coalesce(json_extract_string(v, '$.server_name'), '') AS server_name,
        replace(coalesce(json_extract_string(v, '$.server_name'), ''), '.', '_') AS domain,
        abs(coalesce(TRY_CAST(json_extract(v, '$.length.new') AS BIGINT), 0)
            - coalesce(TRY_CAST(json_extract(v, '$.length.old') AS BIGINT), 0)) AS bytes,
        json_extract_string(v, '$.meta.domain') AS meta_domain,
        json_extract_string(v, '$.meta.dt') AS meta_dt
    FROM ok
),
kept AS (
    SELECT * FROM facts WHERE lower(meta_domain) IS DISTINCT FROM 'canary'
)
SELECT to_timestamp(secs - (secs % 3600)) AS hour, meta_domain AS spelling,
       CAST(count(*) AS BIGINT) AS records
FROM facts WHERE lower(meta_domain) = 'canary'
GROUP BY 1, 2
