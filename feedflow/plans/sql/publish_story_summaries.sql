-- uses: article_summaries, stories
SELECT DISTINCT 'processed-data' AS topic, value
FROM article_summaries
WHERE article_id IN (
    SELECT first(article_id ORDER BY published_on NULLS LAST, article_id)
    FROM stories JOIN latest_articles USING (article_id) GROUP BY story_id)
