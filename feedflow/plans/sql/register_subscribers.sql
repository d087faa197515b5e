-- uses: signups
SELECT bot_id, chat_id, bool_and(sent_at IS NOT NULL) AS is_new,
       count(sent_at) AS acknowledgements, min(sent_at) AS first_signup_at
FROM (FROM signups UNION ALL BY NAME FROM subscribers)
GROUP BY bot_id, chat_id
