-- uses: curated
SELECT api_name, endpoint, hour_path, first_response_id, item_count
FROM curated
