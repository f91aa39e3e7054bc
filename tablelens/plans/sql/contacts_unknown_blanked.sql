SELECT
  contact_id,
  client_id,
  contact_ts,
  loaded_ts,
  age,
  nullif(job, 'unknown') AS job,
  nullif(marital, 'unknown') AS marital,
  nullif(education, 'unknown') AS education,
  nullif(credit_default, 'unknown') AS credit_default,
  nullif(housing, 'unknown') AS housing,
  nullif(loan, 'unknown') AS loan,
  nullif(contact, 'unknown') AS contact,
  nullif(month, 'unknown') AS month,
  nullif(day_of_week, 'unknown') AS day_of_week,
  duration,
  campaign,
  pdays,
  previous,
  nullif(poutcome, 'unknown') AS poutcome,
  emp_var_rate,
  cons_price_idx,
  cons_conf_idx,
  euribor3m,
  nr_employed,
  y
FROM bank_contacts
