-- uses: calendar_pages
-- Every event of the stored envelopes, the polled envelopes and the flat table.
SELECT origin, feed_id, envelope_id, fetched_at, processed_time, position,
       event.id AS event_id, event.date_event, event.title.en AS title_en, event.category,
       event.votes, event.coins, event.coins[1].symbol AS symbol,
       CASE WHEN regexp_full_match(
                event.date_event,
                '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?')
            THEN TRY_CAST(event.date_event AS TIMESTAMPTZ) END AS event_time
FROM (
    SELECT 'stored' AS origin, feed_id, snapshot_id AS envelope_id, fetched_at, processed_time,
           CAST(generate_subscripts(body, 1) - 1 AS INTEGER) AS position, unnest(body) AS event
    FROM calendar_snapshots
    UNION ALL BY NAME
    SELECT 'polled' AS origin, feed_id, response_id AS envelope_id, fetched_at,
           CAST(generate_subscripts(body, 1) - 1 AS INTEGER) AS position, unnest(body) AS event
    FROM calendar_pages
    UNION ALL BY NAME
    SELECT 'flat' AS origin,
           {'id': id, 'date_event': date_event, 'title': title, 'coins': coins,
            'category': category, 'created_date': created_date, 'votes': votes,
            'source': NULL} AS event
    FROM flat_events
)
