-- The orders of the newest export of each site and month.
-- uses: snapshot_orders, snapshots
SELECT export_id, line_no, site_id, ordered_at, local_date, month_start, hour(ordered_at)::INT AS order_hour,
       amount, order_no, order_type
FROM snapshot_orders
WHERE export_id IN (SELECT export_id FROM snapshots WHERE next_exported_at IS NULL)
