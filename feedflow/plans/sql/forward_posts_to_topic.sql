-- uses: parsed_lines
SELECT line_id, stream_id, post_id, 'x-stream-data' AS topic, text AS value
FROM parsed_lines
WHERE post_id IS NOT NULL
