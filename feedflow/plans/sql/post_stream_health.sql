-- uses: posts
WITH judged AS (
    SELECT *,
           CASE WHEN raw_line IS NULL OR regexp_full_match(raw_line, '[ \t\r\n]*') THEN 'blank'
                WHEN post_id IS NULL THEN 'broken'
                WHEN line_id IN (SELECT line_id FROM posts) THEN 'new'
                ELSE 'repeat' END AS kind
    FROM parsed_lines
)
SELECT stream_id, date_trunc('hour', received_at) AS hour_start, count(*) AS lines,
       count(*) FILTER (kind = 'blank') AS blank,
       count(*) FILTER (kind = 'broken') AS broken,
       count(*) FILTER (kind = 'new') AS new_posts,
       count(*) FILTER (kind = 'repeat') AS repeats,
       count(*) FILTER (kind = 'new' AND received_at > created_at + INTERVAL 1 HOUR) AS late_posts
FROM judged
GROUP BY ALL
