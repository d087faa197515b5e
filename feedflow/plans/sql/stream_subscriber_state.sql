-- uses: states
SELECT bot_id, chat_id, active, changed_at
FROM states
WHERE next_change IS NULL
