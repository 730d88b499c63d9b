SELECT sample_id, reason
FROM (
  SELECT sample_id,
         latitude IS NULL OR longitude IS NULL AS no_position,
         NOT no_position AND sample_id NOT IN (SELECT sample_id FROM ${geo_normalize}) AS position_out_of_range,
         full_date IS NULL AS no_date,
         measurement IS NULL AS no_measurement,
         measurement < 0 AS negative_measurement,
         length(concentration_class_range) > 64
           OR greatest(length(ocean), length(region), length(marine_setting), length(sampling_method), length(unit),
                       length(concentration_class_text), length(organization)) > 255 AS label_too_long
  FROM ${clean_samples}
) UNPIVOT (applies FOR reason IN (
  no_position, position_out_of_range, no_date, no_measurement, negative_measurement, label_too_long
))
WHERE applies
