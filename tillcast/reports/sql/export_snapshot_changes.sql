-- The orders that differ between successive snapshots.
-- uses: snapshot_orders, snapshots
WITH last_lines AS (
    SELECT export_id, order_no, amount, ordered_at FROM snapshot_orders
    WHERE order_no IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY export_id, order_no)
), earlier AS (
    SELECT s.export_id, order_no, amount FROM snapshots s JOIN last_lines l ON l.export_id = previous_export_id
)
SELECT export_id, order_no, site_id, previous_export_id,
       CASE WHEN n.amount IS NULL THEN 'voided' WHEN o.amount <> n.amount THEN 'corrected'
            WHEN o.amount IS NULL AND ordered_at <= previous_exported_at THEN 'late' END AS change_type,
       o.amount AS old_amount, n.amount AS new_amount
FROM earlier o FULL JOIN last_lines n USING (export_id, order_no) JOIN snapshots USING (export_id)
WHERE change_type IS NOT NULL
