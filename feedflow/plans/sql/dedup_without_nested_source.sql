-- uses: calendar_pages
SELECT endpoint, hour_path, min(response_id) AS first_response_id, count(*) AS copies,
       count(DISTINCT [body]) AS variants
FROM calendar_pages
GROUP BY endpoint, hour_path, page,
         [(event IS NULL, event.id, event.date_event, event.title, event.coins, event.category,
           event.created_date, event.votes) FOR event IN body]
