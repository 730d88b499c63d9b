WITH RECURSIVE samples AS MATERIALIZED ${mapped_samples},
cells AS MATERIALIZED (SELECT DISTINCT cell_row, cell_col FROM samples),
sources AS (
  SELECT cell_row, cell_col, region FROM samples WHERE region IS NOT NULL
  GROUP BY cell_row, cell_col, region
  QUALIFY row_number() OVER (PARTITION BY cell_row, cell_col ORDER BY count(*) DESC, region) = 1
),
reached (cell_row, cell_col, inferred_region, n_steps) AS (
  SELECT *, 0 FROM sources
  UNION
  SELECT c.cell_row, c.cell_col, inferred_region, n_steps + 1
  FROM reached r JOIN cells c
    ON c.cell_row BETWEEN r.cell_row - 1 AND r.cell_row + 1 AND abs(r.cell_col - c.cell_col) IN (0, 1, 719)
  WHERE n_steps < 10
)
SELECT sample_id, inferred_region, n_steps
FROM samples LEFT JOIN reached USING (cell_row, cell_col)
WHERE region IS NULL
QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY n_steps, inferred_region) = 1
