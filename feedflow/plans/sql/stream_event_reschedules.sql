-- uses: event_sightings
WITH histories AS (
    SELECT event_id,
           list({'day': CAST(event_time AS DATE), 'title_en': title_en, 'fetched_at': fetched_at}
                ORDER BY fetched_at, envelope_id, processed_time, position) AS seen
    FROM event_sightings
    WHERE origin = 'stored' AND event_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY event_id
)
SELECT event_id, seen[1].day AS first_day, seen[-1].day AS current_day,
       CAST(current_day - first_day AS INTEGER) AS moved_days,
       seen[-1].title_en AS title_en, seen[-1].fetched_at AS last_seen
FROM histories
WHERE first_day != current_day
