-- uses: latest_articles
WITH named AS (
    SELECT *, count(*) OVER (PARTITION BY symbol) AS articles
    FROM (SELECT article_id, unnest(coins) AS symbol FROM latest_articles)
)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS together,
       a.articles AS articles_a, b.articles AS articles_b,
       count(*) * (SELECT count(DISTINCT article_id) FROM named) / (a.articles * b.articles) AS lift
FROM named AS a JOIN named AS b ON a.article_id = b.article_id AND a.symbol < b.symbol
GROUP BY a.symbol, b.symbol, a.articles, b.articles
