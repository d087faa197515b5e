-- uses: event_sightings
-- The distinct messages of each origin, and their two members as JSON strings.
SELECT DISTINCT origin,
       CAST(to_json(date_event) AS VARCHAR) AS quoted_date,
       CAST(to_json(concat_ws(' — ', strftime(event_time, '%Y-%m-%d'),
                              title_en || ' (' || symbol || ')')) AS VARCHAR) AS quoted_summary,
       concat('{', '"timestamp":' || quoted_date || ',', '"summary":', quoted_summary, '}') AS value
FROM event_sightings
