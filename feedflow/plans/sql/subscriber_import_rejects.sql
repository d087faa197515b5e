-- uses: file_elements
SELECT file_id, position, bot_id, if(chat_id IS NULL, 'bad_id', 'after_bad_id') AS reason, chat_id
FROM file_elements
WHERE position >= first_bad
UNION ALL
SELECT file_id, -1, bot_id, 'no_list', NULL
FROM (
    SELECT *, CASE WHEN json_valid(file_text) THEN file_text END AS document FROM subscriber_files
)
WHERE json_type(document) IS DISTINCT FROM 'ARRAY'
  AND json_type(document, '$.subscribers') IS DISTINCT FROM 'ARRAY'
