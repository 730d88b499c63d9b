FROM ${shown_samples}
WHERE (${start} IS NULL OR full_date >= ${start}) AND (${end} IS NULL OR full_date < ${end})
