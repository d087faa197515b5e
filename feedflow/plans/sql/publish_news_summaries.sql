-- uses: article_summaries
SELECT DISTINCT 'processed-data' AS topic, value
FROM article_summaries
