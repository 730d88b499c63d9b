-- The first accepted form that gives a real date, for each full_date text in the table "raw".
WITH texts AS (
  SELECT DISTINCT full_date AS raw_date,
         regexp_replace(full_date, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS stripped
  FROM raw
),
numbers AS (
  SELECT *, list_transform(regexp_extract_all(stripped, '\d+'), lambda digits: TRY_CAST(digits AS INTEGER)) AS n
  FROM texts
),
readings AS (
  SELECT raw_date, unnest([
    {form_no: 1, y: n[3], m: n[1], d: n[2], fits: regexp_full_match(stripped, '\d\d?-\d\d?-\d{4}')},
    {form_no: 2, y: n[3], m: n[1], d: n[2], fits: regexp_full_match(stripped, '\d\d?/\d\d?/\d{4}')},
    {form_no: 3, y: n[1], m: n[2], d: n[3], fits: regexp_full_match(stripped, '\d{4}-\d\d?-\d\d?')},
    {form_no: 4, y: n[3], m: n[1], d: n[2], fits: n[4] BETWEEN 1 AND 12
       AND regexp_full_match(stripped, '\d\d?/\d\d?/\d{4} \d\d?:[0-5]\d:[0-5]\d [AaPp][Mm]')},
    {form_no: 5, y: n[1], m: n[2], d: n[3], fits: n[4] <= 23
       AND regexp_full_match(stripped, '\d{4}-\d\d?-\d\d? \d\d?:[0-5]\d:[0-5]\d')},
    {form_no: 6, y: n[3], m: n[2], d: n[1], fits: regexp_full_match(stripped, '\d\d?/\d\d?/\d{4}')}
  ], recursive := true)
  FROM numbers
),
days AS (SELECT *, TRY_CAST(y || '-' || m || '-' || d AS DATE) AS sampled_on FROM readings WHERE fits)
SELECT raw_date, arg_min(sampled_on, form_no) AS sampled_on, min(form_no) AS form_no
FROM days
WHERE sampled_on BETWEEN DATE '1677-09-22' AND DATE '2262-04-11'
GROUP BY raw_date
