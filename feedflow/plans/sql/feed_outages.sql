-- uses: polls
WITH runs AS (
    SELECT *, lead(fetched_at) OVER feed AS next_poll_at,
           row_number() OVER feed - row_number() OVER (
               PARTITION BY feed_id, outcome = 'ok' ORDER BY fetched_at, response_id) AS run
    FROM polls
    WINDOW feed AS (PARTITION BY feed_id ORDER BY fetched_at, response_id)
)
SELECT first(response_id ORDER BY fetched_at, response_id) AS first_response_id, feed_id,
       min(fetched_at) AS started_at, max(fetched_at) AS last_failed_at, count(*) AS failures,
       count(*) FILTER (http_status = 429) AS rate_limited,
       last(next_poll_at ORDER BY fetched_at, response_id) AS recovered_at
FROM runs
WHERE outcome != 'ok'
GROUP BY feed_id, run
