-- uses: latest_events, latest_articles, mentions
SELECT symbol, CAST(time AS DATE) AS day,
       count(*) FILTER (kind = 'event') AS events,
       count(*) FILTER (kind = 'article') AS articles,
       count(*) FILTER (kind = 'post') AS posts
FROM (
    SELECT unnest(symbols) AS symbol, event_time AS time, 'event' AS kind
    FROM latest_events WHERE origin = 'stored'
    UNION ALL SELECT unnest(coins), published_at, 'article' FROM latest_articles
    UNION ALL SELECT symbol, received_at, 'post' FROM mentions
)
WHERE time IS NOT NULL
GROUP BY ALL
