WITH stored AS (WITH samples AS ${clean_samples} FROM ${star_contents}),
expected AS (WITH samples AS ${upsert_samples} FROM ${star_contents}),
compared AS (
  SELECT table_name, count_if(is_stored) AS s, count_if(NOT is_stored) AS e
  FROM (SELECT *, true AS is_stored FROM stored UNION ALL SELECT *, false FROM expected)
  GROUP BY table_name, content
)
SELECT table_name, coalesce(sum(s), 0)::BIGINT AS n_stored, coalesce(sum(e), 0)::BIGINT AS n_expected,
       sum(greatest(e - s, 0))::BIGINT AS n_missing, sum(greatest(s - e, 0))::BIGINT AS n_surplus
FROM ${table_counts} LEFT JOIN compared USING (table_name)
GROUP BY table_name
