-- uses: latest_events
WITH versions AS (
    SELECT origin, event_id,
           {'date_event': date_event, 'title_en': title_en, 'symbol': symbol, 'category': category,
            'votes': votes} AS content,
           fetched_at
    FROM latest_events
), merged AS (
    SELECT event_id, stored.content AS old_content,
           stored.fetched_at IS NULL OR coalesce(polled.fetched_at > stored.fetched_at, false)
               AS replaced,
           CASE WHEN replaced THEN polled.content ELSE stored.content END AS new_content,
           greatest(stored.fetched_at, polled.fetched_at) AS last_seen
    FROM (FROM versions WHERE origin = 'stored') AS stored
    FULL JOIN (FROM versions WHERE origin = 'polled') AS polled USING (event_id)
)
SELECT event_id, new_content.*, last_seen,
       CASE WHEN old_content IS NULL THEN 'inserted'
            WHEN old_content IS DISTINCT FROM new_content THEN 'updated'
            ELSE 'unchanged' END AS action
FROM merged
