-- uses: event_summaries
SELECT 'processed-data' AS topic, value
FROM event_summaries
WHERE origin = 'stored'
