-- uses: export_files, export_cells
SELECT feed, column_name, count(DISTINCT file_path) AS files, count(value) AS filled,
       count(*) FILTER (is_boolean) AS boolean_values,
       count(*) FILTER (is_integer) AS integer_values,
       count(*) FILTER (is_money) AS money_values, count(*) FILTER (is_time) AS time_values,
       CASE filled WHEN 0 THEN 'text' WHEN boolean_values THEN 'boolean'
                   WHEN integer_values THEN 'integer' WHEN money_values THEN 'money'
                   WHEN time_values THEN 'time' ELSE 'text' END AS inferred_type
FROM (SELECT file_path, feed, unnest(names) AS column_name FROM export_files WHERE accepted)
LEFT JOIN export_cells USING (file_path, feed, column_name)
GROUP BY feed, column_name
