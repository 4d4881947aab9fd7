WITH d AS (
    SELECT doc_id, dt, "count",
           changeCountByHumans + changeCountByBots AS human_plus_bot,
           CASE WHEN domainCount IS NULL THEN NULL
                ELSE CAST(coalesce(list_sum(map_values(domainCount)), 0) AS BIGINT) END AS domain_sum
    FROM metric_docs
)
SELECT doc_id, dt, "count", human_plus_bot, domain_sum FROM d
WHERE "count" IS NOT NULL
  AND ((human_plus_bot IS NOT NULL AND "count" <> human_plus_bot)
       OR (domain_sum IS NOT NULL AND "count" <> domain_sum))
