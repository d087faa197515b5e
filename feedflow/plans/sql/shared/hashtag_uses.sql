-- uses: posts
-- The exact uses of every hashtag per day, and their share of that day's uses.
SELECT day, tag, count(*) AS uses, count(*) / sum(count(*)) OVER (PARTITION BY day) AS share
FROM (
    SELECT DISTINCT post_id, CAST(received_at AS DATE) AS day,
           lower(unnest(regexp_extract_all(text, '#([A-Za-z][A-Za-z0-9_]*)', 1))) AS tag
    FROM posts
)
GROUP BY day, tag
