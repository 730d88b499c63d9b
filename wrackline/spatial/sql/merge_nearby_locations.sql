WITH RECURSIVE samples AS MATERIALIZED (
  SELECT *, min(sample_id) OVER (PARTITION BY latitude, longitude) AS spot FROM ${geo_normalize}
),
spots AS (FROM samples WHERE sample_id = spot),
links AS MATERIALIZED (
  SELECT a.spot, b.spot AS other
  FROM spots a JOIN spots b ON b.latitude BETWEEN a.latitude - 0.01 AND a.latitude + 0.01
  WHERE round(2 * 6371000 * asin(least(1, sqrt(
          sin(radians(b.latitude - a.latitude) / 2) ** 2
          + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ** 2
        )))) <= 500
),
reached (origin, spot) AS (
  SELECT spot, spot FROM spots UNION SELECT origin, other FROM reached JOIN links USING (spot)
),
sites AS (SELECT spot, min(origin) AS site_id FROM reached GROUP BY spot)
SELECT sample_id, site_id, count(*) OVER (PARTITION BY site_id) AS site_samples FROM samples JOIN sites USING (spot)
