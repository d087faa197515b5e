-- uses: states
SELECT bot_id, count(chat_id) AS subscriber_count,
       concat('[', string_agg(chr(10) || '  ' || chat_id, ',' ORDER BY chat_id) || chr(10), ']')
           AS file_text
FROM (SELECT bot_id FROM subscribers UNION SELECT bot_id FROM signups)
LEFT JOIN (FROM states WHERE active AND next_change IS NULL) USING (bot_id)
GROUP BY bot_id
