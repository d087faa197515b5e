-- Each line of the post stream once. post_id is null unless it holds a post.
SELECT line_id, stream_id, received_at, raw_line, text, author_id, reply_to,
       CASE WHEN text IS NOT NULL THEN id END AS post_id,
       CASE WHEN regexp_full_match(
                created,
                '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?')
            THEN TRY_CAST(created AS TIMESTAMPTZ) END AS created_at,
       list_distinct([
           upper(tag) FOR tag IN regexp_extract_all(text, '\$([A-Za-z][A-Za-z0-9]*)', 1)
       ]) AS symbols
FROM (
    SELECT *,
           CASE WHEN json_type(data, '$.id') = 'VARCHAR' THEN data ->> '$.id' END AS id,
           CASE WHEN json_type(data, '$.text') = 'VARCHAR' THEN data ->> '$.text' END AS text,
           CASE WHEN json_type(data, '$.author_id') = 'VARCHAR' THEN data ->> '$.author_id' END
               AS author_id,
           CASE WHEN json_type(data, '$.created_at') = 'VARCHAR' THEN data ->> '$.created_at' END
               AS created,
           CASE WHEN json_type(data, '$.reply_to') = 'VARCHAR' THEN data ->> '$.reply_to' END
               AS reply_to
    FROM (
        SELECT DISTINCT *,
               json_extract(CASE WHEN json_valid(raw_line) THEN raw_line END, '$.data') AS data
        FROM post_lines
    )
)
