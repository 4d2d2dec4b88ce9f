-- Every non-empty export line with its unquoted fields; null where the quoting is broken.
SELECT file_path, line_no,
       if(regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+'),
          [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
           FOR field IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),', 1)],
          NULL) AS fields
FROM export_lines WHERE line_text <> ''
