-- One row per accepted record in the table "records" and field of its "header", with the field's number if it is one.
WITH split AS (
  SELECT record_no, string_split(header, ',') AS names,
         regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS fields
  FROM records
  WHERE record_text NOT IN ('', header)
    AND regexp_full_match(record_text || ',', '(("([^"]|"")*"|[^",\r\n]*),)+')
),
written AS (
  SELECT record_no, generate_subscripts(names, 1) AS field_no, unnest(names) AS field_name, unnest(fields) AS field
  FROM split
  WHERE len(fields) <= len(names)
),
unquoted AS (SELECT *, if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field) AS content FROM written)
SELECT record_no, field_no, field_name,
       CASE WHEN content NOT IN (
         '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
         '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
       ) THEN content END AS text_value,
       CASE WHEN regexp_full_match(content, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
             AND isfinite(TRY_CAST(content AS DOUBLE)) THEN TRY_CAST(content AS DOUBLE) END AS number
FROM unquoted
