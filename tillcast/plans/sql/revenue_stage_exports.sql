-- The daily sums of each export's latest month.
-- uses: snapshot_orders
SELECT export_id, site_id, local_date, sum(amount)::BIGINT AS revenue FROM snapshot_orders GROUP BY ALL
