-- uses: posts
-- Each coin that each post names.
SELECT post_id, received_at, unnest(symbols) AS symbol
FROM posts
