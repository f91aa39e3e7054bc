SELECT row_number() OVER (ORDER BY loaded_ts ASC NULLS FIRST, contact_id ASC NULLS FIRST,
    client_id ASC NULLS FIRST, contact_ts ASC NULLS FIRST, age ASC NULLS FIRST, job ASC NULLS FIRST,
    marital ASC NULLS FIRST, education ASC NULLS FIRST, credit_default ASC NULLS FIRST, housing ASC NULLS FIRST,
    loan ASC NULLS FIRST, contact ASC NULLS FIRST, month ASC NULLS FIRST, day_of_week ASC NULLS FIRST,
    duration ASC NULLS FIRST, campaign ASC NULLS FIRST, pdays ASC NULLS FIRST, previous ASC NULLS FIRST,
    poutcome ASC NULLS FIRST, emp_var_rate ASC NULLS FIRST, cons_price_idx ASC NULLS FIRST,
    cons_conf_idx ASC NULLS FIRST, euribor3m ASC NULLS FIRST, nr_employed ASC NULLS FIRST, y ASC NULLS FIRST
  )::BIGINT AS id, *
FROM bank_contacts
