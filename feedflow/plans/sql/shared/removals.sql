-- The failures that end a subscription.
SELECT *
FROM send_failures
WHERE contains(error_text, 'bot was blocked') OR contains(error_text, 'chat not found')
