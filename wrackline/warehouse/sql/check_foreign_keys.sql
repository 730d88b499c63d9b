SELECT table_name, column_name, count(id) AS n_checked, count(*) FILTER (is_orphan) AS n_orphans,
       count(DISTINCT id) FILTER (is_orphan) AS n_orphan_ids
FROM ${staged_foreign_keys}
GROUP BY ALL
