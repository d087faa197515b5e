-- uses: latest_articles, mentions
SELECT post_id, mentions.symbol, received_at, article_id, sentiment
FROM mentions
LEFT JOIN (SELECT unnest(coins) AS symbol, article_id, published_at, sentiment FROM latest_articles)
    AS news
    ON news.symbol = mentions.symbol
    AND published_at BETWEEN received_at - INTERVAL 24 HOUR AND received_at
QUALIFY row_number() OVER (
    PARTITION BY post_id, mentions.symbol ORDER BY published_at DESC, article_id DESC) = 1
