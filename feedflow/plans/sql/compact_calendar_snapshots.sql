SELECT strftime(fetched_at, '%Y/%m/%d/%H') AS hour_path,
       first(snapshot_id ORDER BY processed_time, snapshot_id) AS snapshot_id,
       min(processed_time) AS processed_time,
       CAST(len(body) AS INTEGER) AS event_count,
       count(*) AS stored_rows
FROM calendar_snapshots
GROUP BY hour_path, page, body
