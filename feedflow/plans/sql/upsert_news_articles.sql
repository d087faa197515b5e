-- uses: article_sightings
SELECT article_id, title, text, lang, publisher, published_on, sentiment,
       min(fetched_at) OVER article AS first_seen, fetched_at AS last_seen,
       bool_and(origin = 'polled') OVER article AS is_new
FROM article_sightings
WINDOW article AS (PARTITION BY article_id)
QUALIFY row_number() OVER (
    PARTITION BY article_id
    ORDER BY fetched_at DESC, origin = 'stored' DESC, envelope_id DESC, processed_time DESC,
             position DESC) = 1
