-- Each sign-up once.
SELECT DISTINCT *
FROM bot_commands
WHERE chat_id IS NOT NULL AND (message_text = '/start' OR starts_with(message_text, '/start '))
