-- uses: saved_chats
SELECT bot_id, chat_id, file_id
FROM saved_chats
