-- DuckDB has no compatibility decomposition, so this covers only accents, ordinal signs, the
-- no-break space and full-width forms.
-- uses: export_fields
WITH raw AS (
    SELECT file_path, generate_subscripts(fields, 1)::INT AS field_no, unnest(fields) AS raw_name
    FROM export_fields WHERE line_no = 1
), narrowed AS (
    SELECT *, array_to_string(
        [if(unicode(c) BETWEEN 65281 AND 65374, chr(unicode(c) - 65248), c)
         FOR c IN string_split(raw_name, '')], '') AS narrow
    FROM raw
), plain AS (
    SELECT * EXCLUDE (narrow),
           narrow.translate('ºª' || chr(160), 'oa ').strip_accents()
                 .regexp_replace('[^\x00-\x7F]', '', 'g').lower()
                 .regexp_replace('[^a-z0-9]+', '_', 'g').trim('_') AS column_name
    FROM narrowed
)
SELECT *, CASE WHEN column_name = '' THEN 'empty'
               WHEN count(*) OVER (PARTITION BY file_path, column_name) > 1 THEN 'clash'
          END AS problem
FROM plain
