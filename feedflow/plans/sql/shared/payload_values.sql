-- uses: polls
-- Every value of every usable payload. path has no list positions; place has them.
SELECT response_id, api_name, fetched_at, node.fullkey AS place, node.atom,
       replace(regexp_replace(node.fullkey, '\[\d+\]', '[]', 'g'), '"', '') AS path,
       CASE node.type WHEN 'VARCHAR' THEN 'string' WHEN 'UBIGINT' THEN 'bigint'
                      ELSE lower(node.type) END AS value_type
FROM polls, json_tree(document) AS node
