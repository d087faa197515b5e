-- uses: parsed_lines
SELECT time_bucket(INTERVAL 15 MINUTE, created_at) - to_minutes(15 * quarters) AS window_start,
       symbol, count(DISTINCT post_id) AS posts
FROM (
    SELECT *, unnest([0, 1, 2, 3]) AS quarters
    FROM (
        SELECT post_id, created_at, unnest(symbols) AS symbol
        FROM parsed_lines
        WHERE post_id IS NOT NULL AND received_at <= created_at + INTERVAL 1 HOUR
    )
)
GROUP BY ALL
