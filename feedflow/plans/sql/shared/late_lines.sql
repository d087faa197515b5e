-- uses: parsed_lines
-- The lines whose post was received more than an hour after its own time.
SELECT line_id, stream_id, received_at, raw_line
FROM parsed_lines
WHERE post_id IS NOT NULL AND received_at > created_at + INTERVAL 1 HOUR
