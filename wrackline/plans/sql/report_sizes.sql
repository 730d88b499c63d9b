-- The size of each of the seventeen reports.
SELECT 'region_avg_top10' AS report_name, count(*) AS n_rows, sum(n_samples)::BIGINT AS sum_n_samples
FROM ${region_avg_top10}
UNION ALL SELECT 'depth_band_avg', count(*), sum(n_samples)::BIGINT FROM ${depth_band_avg}
UNION ALL SELECT 'region_ocean_totals', count(*), sum(n_samples)::BIGINT FROM ${region_ocean_totals}
UNION ALL SELECT 'region_hotspots', count(*), NULL FROM ${region_hotspots}
UNION ALL SELECT 'method_effects', count(*), sum(n_samples)::BIGINT FROM ${method_effects}
UNION ALL SELECT 'class_by_region', count(*), sum(n_samples)::BIGINT FROM ${class_by_region}
UNION ALL SELECT 'paired_observations', count(*), NULL FROM ${paired_observations}
UNION ALL SELECT 'year_trend', count(*), sum(n_samples)::BIGINT FROM ${year_trend}
UNION ALL SELECT 'ocean_ranking', count(*), sum(n_samples)::BIGINT FROM ${ocean_ranking}
UNION ALL SELECT 'organization_activity', count(*), sum(n_samples)::BIGINT FROM ${organization_activity}
UNION ALL SELECT 'zones_high_high', count(*), NULL FROM ${zones_high_high}
UNION ALL SELECT 'zones_low_high', count(*), NULL FROM ${zones_low_high}
UNION ALL SELECT 'samples_per_year', count(*), sum(n_samples)::BIGINT FROM ${samples_per_year}
UNION ALL SELECT 'methods_by_year', count(*), sum(n_samples)::BIGINT FROM ${methods_by_year}
UNION ALL SELECT 'methods_by_depth', count(*), sum(n_samples)::BIGINT FROM ${methods_by_depth}
UNION ALL SELECT 'setting_ranking', count(*), sum(n_samples)::BIGINT FROM ${setting_ranking}
UNION ALL SELECT 'monthly_trend', count(*), sum(n_samples)::BIGINT FROM ${monthly_trend}
