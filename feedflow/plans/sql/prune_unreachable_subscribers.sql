-- uses: removals
SELECT bot_id, chat_id, count(failed_at) = 0 AS kept, min(failed_at) AS removed_at
FROM subscribers LEFT JOIN removals USING (bot_id, chat_id)
GROUP BY bot_id, chat_id
