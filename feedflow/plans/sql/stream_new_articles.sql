-- uses: article_sightings
SELECT article_id, fetched_at AS first_seen, feed_id, title,
       epoch_us(fetched_at) // 1000000 - published_on AS delay_seconds
FROM article_sightings
WHERE origin = 'polled'
QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY fetched_at, envelope_id, position) = 1
