-- uses: latest_events
SELECT symbol,
       CAST(row_number() OVER (PARTITION BY symbol ORDER BY event_time, event_id) AS INTEGER)
           AS position,
       event_id, event_time, title_en
FROM (
    SELECT unnest(symbols) AS symbol, event_id, event_time, title_en
    FROM latest_events
    WHERE origin = 'stored' AND event_time >= (SELECT max(fetched_at) FROM calendar_snapshots)
)
QUALIFY position <= 16
