WITH RECURSIVE hot AS MATERIALIZED (
  SELECT cell_row, cell_col, count(*) AS n_rated, [cell_row, cell_col] AS cell
  FROM ${mapped_samples}
  WHERE concentration_class_text IN ('Very Low', 'Low', 'Medium', 'High', 'Very High')
  GROUP BY cell_row, cell_col
  HAVING 2 * count_if(concentration_class_text IN ('High', 'Very High')) >= count(*)
),
touching AS MATERIALIZED (
  SELECT a.cell, b.cell AS other
  FROM hot a JOIN hot b
    ON b.cell_row BETWEEN a.cell_row - 1 AND a.cell_row + 1 AND abs(a.cell_col - b.cell_col) IN (0, 1, 719)
),
reached (origin, cell) AS (
  SELECT cell, cell FROM hot UNION SELECT origin, other FROM reached JOIN touching USING (cell)
)
SELECT cell_row, cell_col, n_rated, min(origin)[1] AS patch_row, min(origin)[2] AS patch_col, count(*) AS patch_cells
FROM hot JOIN reached USING (cell)
GROUP BY ALL
