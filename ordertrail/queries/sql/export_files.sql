-- Each export file with its feed and, if it is accepted, its plain column names.
-- uses: normalize_export_headers
SELECT file_path, split_part(file_path, '/', 1) AS feed, names,
       feed IN ('installs', 'events', 'billing') AND names IS NOT NULL AS accepted
FROM (SELECT DISTINCT file_path FROM export_lines)
LEFT JOIN (
    SELECT file_path, list(column_name ORDER BY field_no) AS names
    FROM normalize_export_headers GROUP BY file_path HAVING count(problem) = 0
) USING (file_path)
