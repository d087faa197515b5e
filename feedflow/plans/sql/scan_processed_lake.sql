SELECT api_name, strftime(fetched_at, '%Y/%m/%d/%H') AS hour_path, count(*) AS stored_rows,
       count(DISTINCT snapshot_id) AS snapshots, CAST(sum(coalesce(size, 0)) AS BIGINT) AS items,
       max(processed_time) AS last_processed
FROM (
    SELECT 'calendar' AS api_name, fetched_at, snapshot_id, processed_time, len(body) AS size
    FROM calendar_snapshots
    UNION ALL
    SELECT 'news', fetched_at, snapshot_id, processed_time, len(articles) FROM news_snapshots
)
GROUP BY ALL
