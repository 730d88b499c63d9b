FROM (
  SELECT sample_id, latitude, if(s.longitude > 180, s.longitude - 360, s.longitude) AS longitude,
         s.longitude > 180 AS wrapped
  FROM plastic_samples s
  -- The ranges alone could let NaN through: they may be answered from file statistics, which ignore it.
  WHERE isfinite(s.latitude) AND isfinite(s.longitude)
)
WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
