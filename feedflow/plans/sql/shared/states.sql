-- uses: signups, removals
-- Whether a chat is a member from each of its changes until the next. The stored set has no time.
SELECT bot_id, chat_id, changed_at, active,
       coalesce(lag(active) OVER chat, false) AS was_active,
       lead(changed_at) OVER chat AS next_change
FROM (
    SELECT bot_id, chat_id, changed_at, bool_and(active) AS active
    FROM (
        SELECT bot_id, chat_id, sent_at AS changed_at, true AS active FROM signups
        UNION ALL SELECT bot_id, chat_id, failed_at, false FROM removals
        UNION ALL SELECT bot_id, chat_id, NULL, true FROM subscribers
    )
    GROUP BY ALL
)
WINDOW chat AS (PARTITION BY bot_id, chat_id ORDER BY changed_at NULLS FIRST)
