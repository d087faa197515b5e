-- uses: stories
SELECT article_id, story_id, count(*) OVER story AS story_articles,
       count(DISTINCT publisher) OVER story AS story_publishers
FROM stories JOIN latest_articles USING (article_id)
WINDOW story AS (PARTITION BY story_id)
