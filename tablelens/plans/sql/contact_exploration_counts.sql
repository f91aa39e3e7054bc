SELECT count(*)::BIGINT AS n_rows,
  count(marital)::BIGINT AS n_marital,
  count(*) FILTER (WHERE marital = 'married')::BIGINT AS n_married,
  count(*) FILTER (WHERE marital = 'unknown')::BIGINT AS n_marital_unknown,
  count(DISTINCT marital)::BIGINT AS distinct_marital,
  max(marital) AS max_marital,
  count(*) FILTER (WHERE duration <= 0)::BIGINT AS n_duration_nonpositive,
  count(*) FILTER (WHERE previous <= 0)::BIGINT AS n_previous_nonpositive,
  max(age) AS max_age, min(age) AS min_age,
  quantile_cont(age, 0.5) AS median_age
FROM bank_contacts
