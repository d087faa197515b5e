-- uses: polls
SELECT response_id, feed_id, if(polls.outcome = 'ok', 'landed', polls.outcome) AS outcome,
       CASE WHEN polls.outcome = 'ok' THEN polls.object_key END AS object_key
FROM polls
