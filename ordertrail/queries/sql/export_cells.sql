-- Each non-empty field of each well-shaped record, with the types that it can be read as.
-- uses: export_files, export_fields
SELECT *, lower(value) IN ('true', 'false') AS is_boolean,
       regexp_full_match(value, '-?\d{1,18}') AS is_integer,
       regexp_full_match(value, '-?\d{1,16}(\.\d\d?)?') AS is_money,
       regexp_full_match(value, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:\d\d)?')
           AND (try_cast(value AS TIMESTAMP) >= '0001-01-01') IS TRUE AS is_time
FROM (
    SELECT file_path, line_no, feed, unnest(names) AS column_name, unnest(fields) AS value
    FROM export_files JOIN export_fields USING (file_path)
    WHERE accepted AND line_no > 1 AND len(fields) = len(names)
)
WHERE value <> ''
