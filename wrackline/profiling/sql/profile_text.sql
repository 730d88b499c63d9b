SELECT column_name, coalesce(sum(n_rows) FILTER (text_value IS NOT NULL), 0)::BIGINT AS n_values, n_distinct,
       first(text_value ORDER BY n_rows DESC, text_value) FILTER (text_value IS NOT NULL) AS top_value,
       max(n_rows) FILTER (text_value IS NOT NULL) AS top_count
FROM ${profile_values}
GROUP BY ALL
