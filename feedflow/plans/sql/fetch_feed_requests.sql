-- uses: polls
WITH addressed AS (
    SELECT feed_id, url,
           array_to_string([
               replace(url_encode(param.name) || '=' || url_encode(param.value), '%20', '+')
               FOR param IN params], '&') AS query
    FROM feed_requests
), answers AS (
    SELECT * FROM polls
    QUALIFY row_number() OVER (PARTITION BY feed_id ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT feed_id,
       concat(url, if(contains(url, '?'), '&', '?') || nullif(query, '')) AS request_url,
       response_id, http_status, coalesce(outcome, 'no_answer') AS outcome, document AS payload
FROM addressed LEFT JOIN answers USING (feed_id)
