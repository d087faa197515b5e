-- uses: news_pages
-- Every article with an id in the stored and the polled envelopes.
SELECT * EXCLUDE (article), article.id AS article_id, article.* EXCLUDE (id)
FROM (
    SELECT 'stored' AS origin, feed_id, snapshot_id AS envelope_id, fetched_at, processed_time,
           generate_subscripts(articles, 1) AS position, unnest(articles) AS article
    FROM news_snapshots
    UNION ALL BY NAME
    SELECT 'polled' AS origin, feed_id, response_id AS envelope_id, fetched_at,
           generate_subscripts(articles, 1) AS position, unnest(articles) AS article
    FROM news_pages
)
WHERE article.id IS NOT NULL
