-- uses: latest_events
-- The distinct labels of each day's events.
SELECT DISTINCT CAST(event_time AS DATE) AS day, title_en || ' (' || symbol || ')' AS line
FROM latest_events
WHERE origin = 'stored' AND day IS NOT NULL AND line IS NOT NULL
