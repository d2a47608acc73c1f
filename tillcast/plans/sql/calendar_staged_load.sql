-- The calendar after the staged file is loaded.
-- uses: calendar_line_outcomes
SELECT * FROM calendar_days
UNION ALL
SELECT (SELECT coalesce(max(calendar_id), 0) FROM calendar_days) + row_number() OVER (ORDER BY line_no),
       local_date, nullif(day_name, ''),
       lower(is_day_off) IS DISTINCT FROM 'false', lower(is_weekend) IS DISTINCT FROM 'false',
       lower(is_public_holiday) IS DISTINCT FROM 'false', lower(is_collective_leave) IS DISTINCT FROM 'false',
       coalesce(day_note, '')
FROM calendar_staged JOIN calendar_line_outcomes USING (line_no)
WHERE outcome = 'inserted'
