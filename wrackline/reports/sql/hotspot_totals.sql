SELECT row_number() OVER (ORDER BY total_measurement DESC, region)::INTEGER AS rank_no, *,
       format('{:,}', round_even(total_measurement, 0)::BIGINT) AS total_label
FROM (SELECT region, coalesce(sum(measurement), 0) AS total_measurement FROM ${region_hotspots} GROUP BY region)
