-- Staged revenue lines with their texts read.
SELECT batch_id, line_no, site_id,
       CASE WHEN regexp_full_match(date_text, ' *\d{4}-\d\d-\d\d *')
            THEN try_cast(trim(date_text) AS DATE) END AS local_date,
       date_trunc('month', local_date)::DATE AS month_start,
       try_cast(regexp_extract(revenue_text, '^ *([+-]?\d+)(\.0)? *$', 1) AS BIGINT) AS revenue
FROM revenue_staged
