-- Orders per hour, each by its newest line.
-- uses: parsed_orders
WITH newest AS (
    SELECT o.* FROM parsed_orders o JOIN order_exports USING (export_id)
    WHERE order_no IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY o.site_id, order_no ORDER BY exported_at DESC, export_id DESC, line_no DESC
    ) = 1
)
SELECT site_id, date_trunc('hour', ordered_at) AS hour_start, count(*) AS order_count, sum(amount)::BIGINT AS revenue
FROM newest GROUP BY ALL
