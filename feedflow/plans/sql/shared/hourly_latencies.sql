-- uses: polls
-- All response times of each API and hour, ascending.
SELECT api_name, date_trunc('hour', fetched_at) AS hour_start,
       list(elapsed_ms ORDER BY elapsed_ms) AS times
FROM polls
WHERE elapsed_ms IS NOT NULL
GROUP BY ALL
