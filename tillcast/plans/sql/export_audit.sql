-- Where the lines of each export went.
-- uses: export_headers, parsed_orders, snapshot_orders, snapshots
SELECT e.export_id, e.site_id,
       CASE WHEN NOT usable THEN 'unusable' WHEN s.month_start IS NULL THEN 'empty'
            WHEN s.next_exported_at IS NULL THEN 'current' ELSE 'superseded' END AS status,
       s.month_start,
       (SELECT count(*) FROM export_lines l WHERE l.export_id = e.export_id) AS line_count,
       (SELECT count(*) FROM export_lines l ANTI JOIN parsed_orders USING (export_id, line_no)
        WHERE l.export_id = e.export_id) AS dropped_lines,
       (SELECT count(*) FROM snapshot_orders o WHERE o.export_id = e.export_id) AS kept_lines,
       (SELECT count(*) FROM parsed_orders o
        WHERE o.export_id = e.export_id AND o.ordered_at < s.month_start) AS earlier_lines,
       (SELECT count(*) FROM snapshot_orders o WHERE o.export_id = e.export_id AND amount = 0) AS zero_amounts,
       (SELECT count(*) FROM parsed_orders o
        WHERE o.export_id = e.export_id AND o.ordered_at::DATE > e.exported_at::DATE) AS future_lines
FROM order_exports e JOIN export_headers USING (export_id) LEFT JOIN snapshots s USING (export_id)
