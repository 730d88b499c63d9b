WITH oceans AS (
  SELECT least(row_number() OVER (ORDER BY total_microplastics DESC, ocean), 7)::INTEGER AS place,
         ocean, total_microplastics / sum(total_microplastics) OVER () AS part
  FROM ${ocean_ranking}
  WHERE ocean IS NOT NULL AND total_microplastics IS NOT NULL
  QUALIFY sum(total_microplastics) OVER () > 0
),
slices AS (
  SELECT place AS rank_no, if(place = 7, 'Others', ocean) AS ocean, sum(part) AS share FROM oceans GROUP BY ALL
)
SELECT *, printf('%s (%.1f%%)', ocean, round_even(share * 100, 1) + 0) AS legend
FROM slices
WHERE rank_no < 7 OR share > 0
