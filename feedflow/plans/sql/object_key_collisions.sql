-- uses: polls
SELECT object_key, count(*) AS responses, count(DISTINCT feed_id) AS feeds,
       last(response_id ORDER BY fetched_at, response_id) AS surviving_response_id,
       count(DISTINCT payload) - 1 AS lost_payloads
FROM polls
WHERE outcome = 'ok'
GROUP BY object_key
HAVING count(*) > 1
