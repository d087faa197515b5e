-- uses: calendar_pages
-- Without processed_time, which is the time of the run.
SELECT endpoint, hour_path, min(response_id) AS first_response_id, count(*) AS copies, page, body
FROM calendar_pages
GROUP BY endpoint, hour_path, page, body
