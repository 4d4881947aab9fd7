-- Window partials (replays once) whose counters disagree.
WITH p AS (SELECT DISTINCT ON (writer_id, batch_id, window_start) * FROM window_partials),
d AS (
    SELECT writer_id, batch_id, window_start, change_count,
           human_count + bot_count AS human_plus_bot,
           CAST(coalesce(list_sum(map_values(domain_count)), 0) AS BIGINT) AS domain_sum
    FROM p
)
SELECT * FROM d WHERE change_count <> human_plus_bot OR change_count <> domain_sum
