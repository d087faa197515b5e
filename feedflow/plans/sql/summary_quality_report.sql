-- uses: latest_events
SELECT feed_id, count(*) AS events,
       count(*) FILTER (date_event IS NULL) AS no_date,
       count(*) FILTER (date_event IS NOT NULL AND event_time IS NULL) AS bad_date,
       count(*) FILTER (title_en IS NULL) AS no_title,
       count(*) FILTER (symbol IS NULL) AS no_symbol,
       count(*) FILTER (event_time IS NULL AND title_en || symbol IS NULL) AS empty_summary,
       count(*) FILTER (len(coins) > 1) AS several_coins
FROM latest_events
WHERE origin = 'stored'
GROUP BY feed_id
