-- uses: calendar_pages, news_pages
-- The distinct envelopes of both feeds per endpoint and hour.
SELECT api_name, endpoint, hour_path, min(response_id) AS first_response_id, count(*) AS copies,
       CAST(len(body) AS INTEGER) AS item_count
FROM calendar_pages
GROUP BY api_name, endpoint, hour_path, page, body
UNION ALL
SELECT api_name, endpoint, hour_path, min(response_id), count(*), CAST(len(articles) AS INTEGER)
FROM news_pages
GROUP BY api_name, endpoint, hour_path, source, articles
