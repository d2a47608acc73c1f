-- What loading does with each staged calendar line.
WITH judged AS (
    SELECT line_no,
           CASE WHEN regexp_full_match(date_text, ' *\d{4}-\d\d-\d\d *')
                THEN try_cast(trim(date_text) AS DATE) END AS local_date,
           CASE WHEN local_date IS NULL THEN 'bad_date' WHEN length(day_name) > 10 THEN 'name_too_long'
                WHEN length(day_note) > 100 THEN 'note_too_long' END AS reject_reason
    FROM calendar_staged
)
SELECT line_no, local_date, CASE
           WHEN reject_reason IS NOT NULL THEN 'rejected'
           WHEN local_date IN (SELECT local_date FROM calendar_days) THEN 'present'
           WHEN line_no > min(line_no) OVER (PARTITION BY local_date, reject_reason) THEN 'present'
           ELSE 'inserted'
       END AS outcome, reject_reason
FROM judged
