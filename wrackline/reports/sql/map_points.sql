WITH pairs AS (
  SELECT latitude, if(longitude > 180, longitude - 360, longitude) AS longitude,
         species_count::DOUBLE AS species, measurement AS microplastics, unnest(range(n_copies))
  FROM ${paired_observations}
)
SELECT layer, row_number() OVER (PARTITION BY layer ORDER BY point_value DESC, latitude, longitude)::INTEGER AS rank_no,
       latitude, longitude, point_value,
       CASE WHEN point_value > -1 THEN ln(1 + point_value) * if(layer = 'species', 20, 50) END AS weight
FROM pairs UNPIVOT (point_value FOR layer IN (species, microplastics))
WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
QUALIFY rank_no <= 200
