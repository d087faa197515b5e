-- uses: states
SELECT bot_id, chat_id,
       CAST(row_number() OVER (PARTITION BY bot_id, chat_id ORDER BY changed_at NULLS FIRST)
            AS INTEGER) AS period_no,
       changed_at AS joined_at,
       (SELECT min(later.changed_at)
        FROM states AS later
        WHERE later.bot_id = states.bot_id AND later.chat_id = states.chat_id AND NOT later.active
          AND coalesce(later.changed_at > states.changed_at, true)) AS left_at
FROM states
WHERE active AND NOT was_active
