SELECT row_number() OVER (ORDER BY count(*) DESC, region)::INTEGER AS rank_no, region, count(*) AS n_high_high
FROM ${tiled_pairs}
WHERE region IS NOT NULL AND pollution_tile = 4 AND species_tile = 4
GROUP BY region
