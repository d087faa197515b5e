-- uses: event_sightings
-- The latest sighting of each event in each origin, with its cleaned symbols.
SELECT *,
       list_distinct([nullif(upper(trim(coin.symbol, ' ')), '') FOR coin IN coins]) AS symbols
FROM event_sightings
WHERE event_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY origin, event_id
    ORDER BY fetched_at DESC, envelope_id DESC, processed_time DESC, position DESC) = 1
