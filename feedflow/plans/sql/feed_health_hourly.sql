-- uses: polls
SELECT feed_id, date_trunc('hour', fetched_at) AS hour_start, count(*) AS polls,
       count(*) FILTER (outcome = 'ok') AS ok,
       count(*) FILTER (outcome = 'no_answer') AS no_answer,
       count(*) FILTER (outcome = 'http_error') AS http_error,
       count(*) FILTER (outcome = 'not_json') AS not_json,
       count(*) FILTER (outcome = 'ok' AND payload IS DISTINCT FROM payload_before) AS changed,
       max(elapsed_ms) AS max_elapsed_ms,
       feed_id IN (SELECT feed_id FROM feed_requests) AS is_defined
FROM (
    SELECT *, lag(payload) OVER (PARTITION BY feed_id, outcome ORDER BY fetched_at, response_id)
               AS payload_before
    FROM polls
)
GROUP BY feed_id, hour_start
