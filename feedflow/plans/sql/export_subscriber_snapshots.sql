SELECT bot_id, count(*) AS subscriber_count,
       '[' || string_agg(chr(10) || '  ' || chat_id, ',' ORDER BY chat_id) || chr(10) || ']'
           AS file_text
FROM (SELECT DISTINCT * FROM subscribers)
GROUP BY bot_id
