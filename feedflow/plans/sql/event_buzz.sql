-- uses: latest_events, mentions
SELECT event_id, events.symbol, event_time,
       count(*) FILTER (received_at < event_time) AS posts_before,
       count(*) FILTER (received_at >= event_time) AS posts_after
FROM (
    SELECT event_id, upper(trim(symbol, ' ')) AS symbol, event_time
    FROM latest_events
    WHERE origin = 'stored' AND event_time IS NOT NULL
) AS events
LEFT JOIN mentions
    ON mentions.symbol = events.symbol
    AND received_at >= event_time - INTERVAL 24 HOUR AND received_at < event_time + INTERVAL 24 HOUR
WHERE events.symbol != ''
GROUP BY ALL
