-- uses: event_sightings, article_sightings
WITH novelties AS (
    SELECT feed_id, first(envelope_id ORDER BY fetched_at, envelope_id) AS response_id
    FROM (
        SELECT origin, feed_id, envelope_id, fetched_at, event_id AS item_id FROM event_sightings
        UNION ALL
        SELECT origin, feed_id, envelope_id, fetched_at, article_id FROM article_sightings
    )
    WHERE origin = 'polled' AND item_id IS NOT NULL
    GROUP BY feed_id, item_id
)
SELECT polls.feed_id, count(DISTINCT polls.response_id) AS polls,
       count(DISTINCT novelties.response_id) AS fruitful_polls,
       count(novelties.response_id) AS items,
       fruitful_polls / count(DISTINCT polls.response_id) AS fruitful_share
FROM polls LEFT JOIN novelties ON novelties.response_id = polls.response_id
GROUP BY polls.feed_id
