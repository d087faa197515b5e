-- uses: parsed_lines
WITH dated AS (
    SELECT DISTINCT post_id, author_id, created_at
    FROM parsed_lines
    WHERE post_id IS NOT NULL AND author_id IS NOT NULL AND created_at IS NOT NULL
), marked AS (
    SELECT *, created_at > lag(created_at) OVER (PARTITION BY author_id ORDER BY created_at)
                               + INTERVAL 30 MINUTE AS opens
    FROM dated
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY author_id ORDER BY created_at) AS session
    FROM marked
)
SELECT author_id, min(created_at) AS started_at, max(created_at) AS ended_at, count(*) AS posts
FROM numbered
GROUP BY author_id, session
