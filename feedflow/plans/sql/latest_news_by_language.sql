-- uses: latest_articles
SELECT lang,
       CAST(row_number() OVER (PARTITION BY lang ORDER BY published_on DESC, article_id DESC)
            AS INTEGER) AS position,
       article_id, published_on, title
FROM (SELECT upper(lang) AS lang, article_id, published_on, title FROM latest_articles)
WHERE lang IS NOT NULL AND published_on IS NOT NULL
QUALIFY position <= 10
