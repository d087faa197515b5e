-- uses: signups
SELECT bot_id, update_id, chat_id, sent_at, 'You are subscribed.' AS reply
FROM signups
