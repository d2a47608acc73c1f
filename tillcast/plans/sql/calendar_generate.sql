-- Every day of the holiday list's years.
WITH days AS (
    SELECT unnest(generate_series(make_date(y, 1, 1), make_date(y, 12, 31), INTERVAL 1 DAY))::DATE AS local_date
    FROM (SELECT DISTINCT year(local_date) AS y FROM holidays)
)
SELECT local_date,
       ['Senin', 'Selasa', 'Rabu', 'Kamis', 'Jumat', 'Sabtu', 'Minggu'][isodow(local_date)] AS day_name,
       isodow(local_date) >= 5 OR holiday_name IS NOT NULL AS is_day_off, isodow(local_date) >= 5 AS is_weekend,
       holiday_name IS NOT NULL AS is_public_holiday,
       coalesce(contains(holiday_name, 'Cuti Bersama'), false) AS is_collective_leave,
       CASE WHEN holiday_name <> '' THEN holiday_name WHEN is_weekend THEN 'Akhir Pekan (' || day_name || ')'
            ELSE '' END AS day_note
FROM days LEFT JOIN holidays USING (local_date)
