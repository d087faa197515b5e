-- uses: event_summaries
SELECT CAST(row_number() OVER (ORDER BY value) AS INTEGER) AS position, value
FROM event_summaries
WHERE origin = 'stored'
ORDER BY value
LIMIT 5
