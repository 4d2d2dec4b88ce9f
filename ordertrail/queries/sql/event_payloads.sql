-- Every event with its payload's fields, and the untouched raw row for settling ties.
WITH texts AS (
    SELECT *, r AS raw,
           json_extract_string(if(json_valid(event_value), event_value, NULL),
               ['/af_order_id', '/af_currency', '/event::country', '/profile::countryselected',
                '/time::local']) AS field
    FROM raw_events r
)
SELECT * EXCLUDE (field) REPLACE (
           country_code.trim(' ').upper() AS country_code, platform.trim(' ').lower() AS platform),
       field[1] AS af_order_id, field[2] AS af_currency, field[3] AS event_country,
       field[4] AS profile_country,
       try_cast(regexp_extract(field[5],
           '^(\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?)(Z|[+-]\d\d(:?\d\d)?)?$', 1)
           AS TIMESTAMP) AS time_local,
       CASE WHEN NOT json_valid(event_value) THEN 'bad_json'
            WHEN field[5] IS NOT NULL AND time_local IS NULL THEN 'bad_local_time'
       END AS parse_error
FROM texts
