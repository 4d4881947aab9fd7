-- Data payload of each captured frame: data lines joined by newline.
WITH lines AS (
    SELECT frame_id, received_at, i,
           regexp_replace(l, '\r$', '') AS line
    FROM (
        SELECT frame_id, received_at,
               unnest(string_split(frame, chr(10))) AS l,
               generate_subscripts(string_split(frame, chr(10)), 1) AS i
        FROM feed_frames
    )
),
data AS (
    SELECT frame_id, received_at, i, regexp_replace(substr(line, 6), '^ ', '') AS d
    FROM lines WHERE starts_with(line, 'data:')
)
SELECT frame_id, received_at, string_agg(d, chr(10) ORDER BY i) AS payload
FROM data GROUP BY frame_id, received_at
