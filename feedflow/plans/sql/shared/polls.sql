-- Each response once, with its outcome. document is the payload if that is usable JSON.
SELECT *,
       CASE WHEN outcome = 'ok' THEN payload END AS document,
       strftime(fetched_at, '%Y/%m/%d/%H') AS hour_path,
       'raw_data/' || api_name || '/' || endpoint
           || strftime(fetched_at, '/%Y/%m/%d/%H/data_%Y%m%d%H%M%S.json') AS object_key
FROM (
    SELECT DISTINCT *,
           CASE WHEN http_status IS NULL THEN 'no_answer'
                WHEN http_status >= 400 THEN 'http_error'
                WHEN payload IS NULL OR NOT json_valid(payload) THEN 'not_json'
                ELSE 'ok' END AS outcome
    FROM feed_responses
)
