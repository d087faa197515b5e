-- uses: event_summaries
WITH rendered AS (
    SELECT value,
           concat('{', chr(10), '  "timestamp": ' || quoted_date || ',' || chr(10),
                  '  "summary": ', quoted_summary, chr(10), '}') AS text,
           text.replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;')
               .replace('"', '&quot;').replace('''', '&#x27;') AS escaped
    FROM event_summaries
    WHERE origin = 'polled'
)
SELECT value, if(length(escaped) <= 4000, 'inline', 'document') AS kind,
       if(kind = 'inline', '<pre>' || escaped || '</pre>', text) AS content
FROM rendered
