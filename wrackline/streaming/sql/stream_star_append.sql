SELECT message_id, sample_id,
       if(m.longitude IS NULL, NULL, m.latitude) AS latitude, if(m.latitude IS NULL, NULL, m.longitude) AS longitude,
       ocean, region, marine_setting, sampling_method, unit,
       if(m.concentration_class_text IS NULL, NULL, m.concentration_class_range) AS concentration_class_range,
       if(m.concentration_class_range IS NULL, NULL, m.concentration_class_text) AS concentration_class_text,
       organization, full_date, measurement, water_sample_depth
FROM ${clean_messages} m
WHERE change_kind = 'new'
