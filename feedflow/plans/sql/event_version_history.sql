-- uses: event_sightings
WITH instants AS (
    SELECT event_id, fetched_at, date_event, title_en, symbol,
           [date_event, title_en, symbol] AS state
    FROM event_sightings
    WHERE origin = 'stored' AND event_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY event_id, fetched_at
        ORDER BY envelope_id DESC, processed_time DESC, position DESC) = 1
), starts AS (
    SELECT * FROM instants
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY event_id ORDER BY fetched_at)
)
SELECT event_id, CAST(row_number() OVER event AS INTEGER) AS version, date_event, title_en, symbol,
       fetched_at AS valid_from, lead(fetched_at) OVER event AS valid_to
FROM starts
WINDOW event AS (PARTITION BY event_id ORDER BY fetched_at)
