-- uses: event_summaries
SELECT 'processed-data' AS topic, value
FROM event_summaries
WHERE origin = 'polled' AND value NOT IN (SELECT value FROM event_summaries WHERE origin = 'stored')
