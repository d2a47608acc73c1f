-- The exports of each site and month in order, each with its neighbours.
-- uses: snapshot_orders
SELECT *, row_number() OVER in_order AS snapshot_no, lag(export_id) OVER in_order AS previous_export_id,
       lag(exported_at) OVER in_order AS previous_exported_at, lead(exported_at) OVER in_order AS next_exported_at
FROM (SELECT DISTINCT site_id, month_start, exported_at, export_id FROM snapshot_orders)
WINDOW in_order AS (PARTITION BY site_id, month_start ORDER BY exported_at, export_id)
