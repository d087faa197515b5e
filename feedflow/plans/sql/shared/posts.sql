-- uses: parsed_lines
-- Each post as it first arrived.
SELECT *
FROM parsed_lines
WHERE post_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at, line_id) = 1
