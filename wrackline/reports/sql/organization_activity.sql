SELECT *, if(rank_no <= 12, least(count(*) OVER (), 12) + 1 - rank_no, NULL)::INTEGER AS chart_no
FROM (
  SELECT row_number() OVER (ORDER BY count(*) DESC, organization NULLS FIRST)::INTEGER AS rank_no,
         organization, count(*) AS n_samples, sum(measurement) AS total_microplastics,
         avg(measurement) AS avg_microplastics
  FROM ${samples_in_window}
  GROUP BY organization
)
