-- uses: saved_chats, states
WITH present AS (FROM states WHERE next_change IS NULL)
SELECT bot_id, chat_id, 'lost' AS effect, changed_at
FROM present ANTI JOIN saved_chats USING (bot_id, chat_id)
WHERE active AND bot_id IN (SELECT bot_id FROM subscriber_files)
UNION ALL
SELECT bot_id, chat_id, if(active IS NULL, 'stranger', 'revived'), changed_at
FROM saved_chats LEFT JOIN present USING (bot_id, chat_id)
WHERE active IS NOT true
