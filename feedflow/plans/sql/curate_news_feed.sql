-- uses: payload_values
-- Without processed_time, which is the time of the run.
WITH contents AS (
    SELECT response_id, list((place, value_type, CAST(atom AS VARCHAR)) ORDER BY place) AS content
    FROM payload_values
    WHERE api_name = 'news' AND (value_type != 'null' OR ends_with(place, ']'))
    GROUP BY response_id
), kept AS (
    SELECT endpoint, hour_path, min(response_id) AS first_response_id, count(*) AS copies,
           arg_min(document, response_id) AS document
    FROM polls JOIN contents USING (response_id)
    WHERE json_type(document) = 'OBJECT'
    GROUP BY endpoint, hour_path, content
)
SELECT * EXCLUDE (document),
       CASE WHEN json_type(document, '$.source') = 'VARCHAR' THEN document ->> '$.source' END
           AS source,
       CASE WHEN json_type(document, '$.articles') = 'ARRAY' THEN [
           CASE WHEN json_type(article, '$.id') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(article ->> '$.id' AS BIGINT) END
           FOR article IN json_extract(document, '$.articles[*]')] END AS article_ids
FROM kept
