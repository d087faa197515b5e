-- uses: posts
-- Who replied to whom.
SELECT DISTINCT reply.author_id AS source, parent.author_id AS target
FROM posts AS reply JOIN posts AS parent ON reply.reply_to = parent.post_id
WHERE source != target
