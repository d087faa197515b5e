-- uses: misfits
SELECT response_id, api_name, hour_path,
       CASE WHEN payload IS NULL OR regexp_full_match(payload, '[ \t\r\n]*') THEN 'empty'
            WHEN document IS NULL THEN 'invalid_json'
            WHEN json_type(document) != 'OBJECT' THEN 'not_object'
            WHEN response_id IN (SELECT response_id FROM misfits) THEN 'wrong_shape' END AS reason,
       payload
FROM polls
WHERE http_status < 400 AND reason IS NOT NULL
