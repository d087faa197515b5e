WITH pages AS (
    SELECT snapshot_id, feed_id, fetched_at,
           coalesce(list_sort(list_distinct([event.id FOR event IN body])), []) AS ids
    FROM calendar_snapshots
    QUALIFY row_number() OVER (PARTITION BY snapshot_id ORDER BY processed_time) = 1
), paired AS (
    SELECT *, lag(snapshot_id) OVER feed AS previous_snapshot_id,
           coalesce(lag(ids) OVER feed, []) AS ids_before
    FROM pages
    WINDOW feed AS (PARTITION BY feed_id ORDER BY fetched_at, snapshot_id)
)
SELECT snapshot_id, feed_id, previous_snapshot_id,
       [id FOR id IN ids IF NOT list_contains(ids_before, id)] AS entered_ids,
       [id FOR id IN ids_before IF NOT list_contains(ids, id)] AS left_ids
FROM paired
WHERE ids != ids_before
