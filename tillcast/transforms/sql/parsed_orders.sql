-- The lines of usable exports that have a readable order time.
-- uses: export_headers
WITH split AS (
    SELECT export_id, line_no, h.site_id, column_names, amount_column, list_transform(
               regexp_extract_all(line_text || ';', '((?:"[^"]*"|[^;"])*);', 1),
               lambda field: trim(replace(regexp_replace(trim(field, ' '), '^"(.*)"$', '\1'), '""', '"'), ' ')
           ) AS fields
    FROM export_lines JOIN export_headers h USING (export_id)
    WHERE usable
), picked AS (
    SELECT export_id, line_no, site_id,
           fields[list_position(column_names, 'order date')] AS moment,
           translate(fields[list_position(column_names, amount_column)], '.,', '') AS digits,
           nullif(fields[list_position(column_names, 'order no')], '') AS order_no,
           lower(nullif(fields[list_position(column_names, 'order type')], '')) AS order_type
    FROM split
)
SELECT export_id, line_no, site_id,
       try_cast(moment || if(len(moment) = 16, ':00', '') AS TIMESTAMP) AS ordered_at,
       coalesce(CASE WHEN regexp_full_match(digits, '[+-]?\d+') THEN try_cast(digits AS BIGINT) END, 0) AS amount,
       order_no, order_type
FROM picked
WHERE regexp_full_match(moment, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?)?')
  AND ordered_at IS NOT NULL
