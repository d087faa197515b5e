-- uses: article_sightings
-- The latest stored sighting of each article, with its cleaned symbols.
SELECT *, to_timestamp(published_on) AS published_at,
       list_distinct([nullif(upper(trim(symbol, ' ')), '') FOR symbol IN symbols]) AS coins
FROM article_sightings
WHERE origin = 'stored'
QUALIFY row_number() OVER (
    PARTITION BY article_id
    ORDER BY fetched_at DESC, envelope_id DESC, processed_time DESC, position DESC) = 1
