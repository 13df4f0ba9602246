-- Every line of both directories (sides A and B) and of the change feed (side C), with its first fault.
WITH trimmed AS (
    SELECT side, line_id,
           regexp_replace(line, '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS line
    FROM (SELECT 'A' AS side, line_id, line FROM geo_a_lines
          UNION ALL SELECT 'B', line_id, line FROM geo_b_lines
          UNION ALL SELECT DISTINCT 'C', change_id, line FROM geo_b_changes)
), cut AS (
    SELECT *, string_split(line, '#') AS fields,
           [CASE WHEN regexp_full_match(part, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                 THEN try_cast(trim(part) AS DOUBLE) END
            FOR part IN string_split(trim(fields[2], '()'), ',')] AS point
    FROM trimmed
)
SELECT side, line_id, fields[1] AS rec_id, point[1] AS x, point[2] AS y,
       list_sort(list_distinct(regexp_extract_all(fields[3], '[^\t-\r\x1c-\x1f\x85\p{Z}]+'))) AS terms,
       CASE WHEN coalesce(line, '') = '' THEN 'blank'
            WHEN len(fields) != 3 THEN 'field_count'
            WHEN NOT regexp_full_match(rec_id, '.[0-9]{1,18}') THEN 'bad_id'
            WHEN NOT coalesce(len(point) = 2 AND abs(x) <= 1e12 AND abs(y) <= 1e12, false) THEN 'bad_location'
       END AS fault
FROM cut
