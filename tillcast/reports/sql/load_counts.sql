-- The line counts of the three file loads.
-- uses: calendar_line_outcomes, staged_revenue_validation, standing_staged_revenue, parsed_orders, current_orders
WITH loads AS (
    SELECT 'calendar_staged' AS source_table, count(*) AS offered, count(*) FILTER (outcome = 'inserted') AS inserted,
           count(*) FILTER (outcome = 'rejected') AS rejected
    FROM calendar_line_outcomes
    UNION ALL
    SELECT 'revenue_staged', count(*), (SELECT count(*) FROM standing_staged_revenue), count(*) FILTER (NOT accepted)
    FROM revenue_staged JOIN staged_revenue_validation USING (batch_id)
    UNION ALL
    SELECT 'export_lines', count(*), (SELECT count(*) FROM current_orders),
           count(*) - (SELECT count(*) FROM parsed_orders)
    FROM export_lines
)
SELECT source_table, offered, inserted, offered - inserted - rejected AS skipped, rejected FROM loads
