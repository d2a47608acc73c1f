-- The calendar after the generated days are offered to it.
-- uses: calendar_generate
SELECT * FROM calendar_days
UNION ALL
SELECT (SELECT coalesce(max(calendar_id), 0) FROM calendar_days) + row_number() OVER (ORDER BY local_date), g.*
FROM calendar_generate g ANTI JOIN calendar_days USING (local_date)
WHERE length(day_note) <= 100
