-- uses: posts
WITH RECURSIVE threads (post_id, root_id, depth) AS (
    SELECT post_id, post_id, 0
    FROM posts
    WHERE reply_to IS NULL OR reply_to NOT IN (SELECT post_id FROM posts)
    UNION ALL
    SELECT posts.post_id, root_id, depth + 1
    FROM threads JOIN posts ON posts.reply_to = threads.post_id
)
SELECT post_id, root_id, depth,
       nullif(count(root_id) OVER (PARTITION BY root_id), 0) AS thread_posts
FROM posts LEFT JOIN threads USING (post_id)
