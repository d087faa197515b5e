-- uses: parsed_lines
-- The exact number of authors who named each coin on a day and in its trailing week.
SELECT DISTINCT symbol, day, count(*) OVER (PARTITION BY symbol, day) AS authors,
       count(DISTINCT author_id) OVER (
           PARTITION BY symbol ORDER BY day RANGE INTERVAL 6 DAY PRECEDING) AS authors_7d
FROM (
    SELECT DISTINCT unnest(symbols) AS symbol, CAST(received_at AS DATE) AS day, author_id
    FROM parsed_lines
    WHERE post_id IS NOT NULL AND author_id IS NOT NULL
)
