SELECT chart_no, organization, n_samples FROM ${organization_activity} WHERE rank_no <= 12
