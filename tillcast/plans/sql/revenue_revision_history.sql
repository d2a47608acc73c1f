-- Each run of consecutive snapshots that give a day the same revenue.
-- uses: revenue_stage_exports, snapshots
WITH days AS (
    SELECT *, snapshot_no - row_number() OVER (PARTITION BY site_id, local_date, revenue ORDER BY snapshot_no) AS run
    FROM revenue_stage_exports JOIN snapshots USING (export_id, site_id)
)
SELECT site_id, local_date,
       (row_number() OVER (PARTITION BY site_id, local_date ORDER BY min(snapshot_no)))::INT AS revision, revenue,
       first(export_id ORDER BY snapshot_no) AS export_id, min(exported_at) AS valid_from,
       last(next_exported_at ORDER BY snapshot_no) AS valid_to
FROM days
GROUP BY site_id, local_date, revenue, run
