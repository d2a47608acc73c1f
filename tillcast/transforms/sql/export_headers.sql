-- Each export's normalised header.
WITH named AS (
    SELECT export_id, site_id, regexp_replace(coalesce(header_line, ''), '^\x{FEFF}', '') AS header,
           CASE WHEN header = '' THEN [] ELSE list_transform(
               regexp_extract_all(header || ';', '((?:"[^"]*"|[^;"])*);', 1),
               lambda name: lower(regexp_replace(
                   replace(regexp_replace(name, '^\s*"(.*)"\s*$', '\1'), '""', '"'), '^\s+|\s+$', '', 'g'
               ))
           ) END AS column_names
    FROM order_exports
)
SELECT export_id, site_id, column_names,
       CASE WHEN list_contains(column_names, 'net amount') THEN 'net amount'
            WHEN list_contains(column_names, 'total amount') THEN 'total amount' END AS amount_column,
       amount_column IS NOT NULL AND list_contains(column_names, 'order date') AS usable
FROM named
