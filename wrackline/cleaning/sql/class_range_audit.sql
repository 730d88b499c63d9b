WITH stripped AS (
  SELECT *, regexp_replace(concentration_class_range, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS bounds
  FROM ${clean_samples}
),
bounded AS (
  SELECT *,
         regexp_full_match(bounds, '\d+(\.\d+)?-\d+(\.\d+)?') AS is_closed,
         CASE WHEN is_closed THEN split_part(bounds, '-', 1)::DOUBLE
              WHEN regexp_full_match(bounds, '>=?\d+(\.\d+)?') THEN ltrim(bounds, '>=')::DOUBLE END AS low,
         CASE WHEN is_closed THEN split_part(bounds, '-', 2)::DOUBLE ELSE 'inf'::DOUBLE END AS high,
         coalesce(low <= high, false) AS is_readable
  FROM stripped
)
SELECT unit, concentration_class_range, is_readable, count(*) AS n_samples,
       count(*) FILTER (is_readable AND measurement < low) AS n_below,
       count(*) FILTER (is_readable AND measurement BETWEEN low AND high) AS n_inside,
       count(*) FILTER (is_readable AND measurement > high) AS n_above
FROM bounded
GROUP BY ALL
