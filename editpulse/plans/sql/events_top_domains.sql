WITH src AS (
    SELECT *,
        CASE WHEN event_type IN ('signup', 'view') THEN NULL
             ELSE 100 * TRY_CAST(json_extract_string(props, '$.k') AS BIGINT) END AS old_len,
        CASE WHEN event_type = 'view' THEN NULL
             ELSE CAST(round(value * 100) AS BIGINT) END AS new_len,
        CASE WHEN event_id % 97 = 0 THEN 'canary' WHEN event_id % 97 = 1 THEN 'CANARY'
             ELSE 'example.org' END AS meta_domain
    FROM events
),
facts AS (
    SELECT coalesce(CAST(floor(epoch(ts)) AS BIGINT), 0) AS secs,
           coalesce(user_id % 5 = 0, false) AS bot,
           replace(coalesce(event_type || '.s' || CAST(user_id % 7 AS VARCHAR) || '.example.org', ''), '.', '_') AS domain,
           abs(coalesce(new_len, 0) - coalesce(old_len, 0)) AS bytes
    FROM src
    WHERE lower(meta_domain) IS DISTINCT FROM 'canary'
),
ranked AS (
    SELECT domain, count(*) AS total,
           row_number() OVER (ORDER BY count(*) DESC, domain) AS rank
    FROM facts GROUP BY domain
)
SELECT CAST(rank AS INTEGER) AS rank, domain, CAST(total AS BIGINT) AS total
FROM ranked WHERE rank <= 10
