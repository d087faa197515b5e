-- uses: event_sightings
-- The offsets are those of a publisher that gets all snapshots in one batch.
WITH quoted AS (
    SELECT DISTINCT feed_id AS bot_id,
           CAST(to_json(date_event) AS VARCHAR) AS date,
           CAST(to_json(concat_ws(' — ', strftime(event_time, '%Y-%m-%d'),
                                  title_en || ' (' || symbol || ')')) AS VARCHAR) AS summary
    FROM event_sightings
    WHERE origin = 'stored'
), published AS (
    SELECT bot_id, concat('{', '"timestamp":' || date || ',', '"summary":', summary, '}') AS value,
           row_number() OVER (PARTITION BY bot_id ORDER BY value) - 1 AS record_offset,
           concat('{', chr(10), '  "timestamp": ' || date || ',' || chr(10),
                  '  "summary": ', summary, chr(10), '}') AS text,
           text.replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;')
               .replace('"', '&quot;').replace('''', '&#x27;') AS escaped
    FROM quoted
)
SELECT bot_id, chat_id, value, record_offset,
       if(length(escaped) <= 4000, 'inline', 'document') AS kind,
       if(kind = 'inline', '<pre>' || escaped || '</pre>', text) AS content
FROM published
JOIN (SELECT DISTINCT * FROM subscribers) USING (bot_id)
