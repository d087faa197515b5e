-- uses: parsed_lines
WITH captured AS (
    SELECT line_id, stream_id || strftime(received_at, '_%Y%m%d.ndjson') AS capture,
           strlen(coalesce(raw_line, '')) + 1 AS size,
           sum(size) OVER (PARTITION BY capture ORDER BY received_at, line_id) - size AS byte_offset
    FROM (SELECT DISTINCT * FROM post_lines)
)
SELECT post_id, capture, CAST(byte_offset AS BIGINT) AS byte_offset
FROM captured
JOIN (SELECT DISTINCT line_id, post_id FROM parsed_lines WHERE post_id IS NOT NULL) USING (line_id)
