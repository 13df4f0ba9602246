-- One row per line with a comma. DuckDB lower-cases letter by letter, so the two rules of Unicode
-- that depend on context, for the dotted capital I and the final sigma, are applied first.
SELECT line_id, received_at, left(date_text, 4) AS year,
       CASE WHEN regexp_full_match(date_text, '[0-9]{8}') AND date_text >= '1900'
            THEN try_strptime(date_text, '%Y%m%d')::DATE END AS day,
       list_sort(list_distinct(regexp_extract_all(
           lower(regexp_replace(replace(text, 'İ', 'i' || chr(775)), '([\p{Lu}\p{Ll}])Σ([^\p{Lu}\p{Ll}]|$)', '\1ς\2', 'g')),
           '[^\t-\r\x1c-\x1f\x85\p{Z}]+'))) AS terms
FROM (SELECT *, split_part(line, ',', 1) AS date_text, substr(line, strpos(line, ',') + 1) AS text
      FROM headline_lines WHERE contains(line, ','))
