-- uses: event_sightings
SELECT DISTINCT envelope_id AS snapshot_id, processed_time, position, event_id, date_event,
       event_time, title_en, symbol
FROM event_sightings
WHERE origin = 'stored'
