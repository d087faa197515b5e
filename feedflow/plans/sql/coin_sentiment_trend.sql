-- uses: latest_articles
WITH daily AS (
    SELECT symbol, CAST(published_at AS DATE) AS day, count(*) AS articles,
           count(*) FILTER (sentiment = 'positive') AS positive,
           count(*) FILTER (sentiment = 'neutral') AS neutral,
           count(*) FILTER (sentiment = 'negative') AS negative
    FROM (SELECT unnest(coins) AS symbol, published_at, sentiment FROM latest_articles)
    WHERE published_at IS NOT NULL
    GROUP BY ALL
)
SELECT *, sum(positive - negative) OVER week
              / nullif(sum(positive + neutral + negative) OVER week, 0) AS score_7d
FROM daily
WINDOW week AS (PARTITION BY symbol ORDER BY day RANGE INTERVAL 6 DAY PRECEDING)
