WITH firsts AS (
    SELECT 'calendar' AS api_name, snapshot_id, fetched_at, min(processed_time) AS first_run
    FROM calendar_snapshots GROUP BY ALL
    UNION ALL
    SELECT 'news', snapshot_id, fetched_at, min(processed_time) FROM news_snapshots GROUP BY ALL
)
SELECT api_name, strftime(fetched_at, '%Y/%m/%d/%H') AS hour_path, count(*) AS snapshots,
       min(epoch_us(first_run) - epoch_us(fetched_at)) / 1000000 AS shortest_wait_seconds,
       max(epoch_us(first_run) - epoch_us(fetched_at)) / 1000000 AS longest_wait_seconds,
       count(*) FILTER (first_run >= date_trunc('hour', fetched_at) + INTERVAL 62 MINUTE)
           AS past_lookback
FROM firsts
GROUP BY ALL
