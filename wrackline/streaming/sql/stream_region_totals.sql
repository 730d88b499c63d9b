SELECT region, ocean, count(*) AS n_samples, round(fsum(measurement), 6) AS sum_measurements
FROM ${deciding_messages}
WHERE change_kind != 'withdraw' AND region IS NOT NULL
GROUP BY ALL
