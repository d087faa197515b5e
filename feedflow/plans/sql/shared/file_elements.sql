-- The elements of each saved file that holds a list; chat_id is null if one does not convert.
SELECT *, min(position) FILTER (chat_id IS NULL) OVER (PARTITION BY file_id) AS first_bad
FROM (
    SELECT file_id, bot_id, position,
           CASE WHEN json_type(element) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(element AS BIGINT)
                WHEN json_type(element) = 'DOUBLE'
                    THEN TRY_CAST(trunc(CAST(element AS DOUBLE)) AS BIGINT)
                WHEN json_type(element) = 'VARCHAR'
                    AND regexp_full_match(element ->> '$', ' *[+-]?[0-9]+ *')
                    THEN TRY_CAST(element ->> '$' AS BIGINT) END AS chat_id
    FROM (
        SELECT file_id, bot_id, unnest(elements) AS element,
               CAST(generate_subscripts(elements, 1) - 1 AS INTEGER) AS position
        FROM (
            SELECT *, CASE WHEN json_valid(file_text) THEN file_text END AS document,
                   json_extract(document, '$[*]') || json_extract(document, '$.subscribers[*]')
                       AS elements
            FROM subscriber_files
        )
    )
)
