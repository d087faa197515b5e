-- uses: misfits
-- The news responses that fit their shape, parsed.
SELECT response_id, feed_id, api_name, endpoint, fetched_at, hour_path,
       unnest(from_json(document, '{"source": "VARCHAR", "articles": [{
           "id": "BIGINT", "title": "VARCHAR", "text": "VARCHAR", "lang": "VARCHAR",
           "url": "VARCHAR", "publisher": "VARCHAR", "published_on": "BIGINT",
           "symbols": ["VARCHAR"], "sentiment": "VARCHAR"}]}'))
FROM polls ANTI JOIN misfits USING (response_id)
WHERE api_name = 'news' AND json_type(document) = 'OBJECT'
