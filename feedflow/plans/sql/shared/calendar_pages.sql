-- uses: misfits
-- The calendar responses that fit their shape, parsed.
SELECT response_id, feed_id, api_name, endpoint, fetched_at, hour_path,
       unnest(from_json(document, '{"page": "BIGINT", "body": [{
           "id": "BIGINT", "date_event": "VARCHAR", "title": {"en": "VARCHAR", "es": "VARCHAR"},
           "coins": [{"name": "VARCHAR", "symbol": "VARCHAR"}], "category": "VARCHAR",
           "created_date": "VARCHAR", "votes": "BIGINT", "source": "VARCHAR"}]}'))
FROM polls ANTI JOIN misfits USING (response_id)
WHERE api_name = 'calendar' AND json_type(document) = 'OBJECT'
