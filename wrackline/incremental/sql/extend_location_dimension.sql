WITH known AS MATERIALIZED ${dim_location},
unseen AS (
  SELECT latitude, longitude FROM sample_feed
  WHERE change_kind != 'withdraw' AND isfinite(latitude) AND isfinite(longitude)
  EXCEPT SELECT latitude, longitude FROM known
)
SELECT *, false AS is_new FROM known
UNION ALL SELECT (SELECT count(*) FROM known) + row_number() OVER (ORDER BY latitude, longitude), *, true FROM unseen
