WITH facts AS (
    SELECT coalesce("timestamp", 0) AS secs,
           coalesce(bot, false) AS bot,
           replace(coalesce(server_name, ''), '.', '_') AS domain,
           abs(coalesce(length.new, 0) - coalesce(length.old, 0)) AS bytes
    FROM change_archive
    WHERE lower(meta.domain) IS DISTINCT FROM 'canary'
),
per_domain AS (
    SELECT secs - (secs % 60) AS m, domain, count(*) AS n,
           count(*) FILTER (WHERE bot) AS bots, sum(bytes) AS bytes
    FROM facts GROUP BY 1, 2
)
SELECT to_timestamp(m) AS dt,
       CAST(sum(n) AS BIGINT) AS change_count,
       CAST(sum(n) - sum(bots) AS BIGINT) AS human_count,
       CAST(sum(bots) AS BIGINT) AS bot_count,
       CAST(sum(bytes) AS BIGINT) AS bytes_changed,
       map_from_entries(list({'key': domain, 'value': CAST(n AS BIGINT)} ORDER BY domain)) AS domain_count
FROM per_domain GROUP BY m
