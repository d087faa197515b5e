-- uses: curated
SELECT api_name, endpoint, hour_path, first_response_id, copies, clock AS processed_time
FROM curated
JOIN (SELECT max(fetched_at) AS clock FROM feed_responses)
    ON hour_path = strftime(clock - INTERVAL 2 MINUTE, '%Y/%m/%d/%H')
