-- uses: polls
SELECT feed_id, date_trunc('minute', fetched_at) AS poll_minute, response_id, object_key
FROM polls
WHERE outcome = 'ok'
QUALIFY row_number() OVER (PARTITION BY feed_id, poll_minute ORDER BY fetched_at, response_id) = 1
