WITH latest AS (
  SELECT * EXCLUDE (_r) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY contact_id
      ORDER BY loaded_ts DESC, (y IS NULL) ASC,
        client_id ASC NULLS FIRST, contact_ts ASC NULLS FIRST, age ASC NULLS FIRST, job ASC NULLS FIRST,
        marital ASC NULLS FIRST, education ASC NULLS FIRST, credit_default ASC NULLS FIRST,
        housing ASC NULLS FIRST, loan ASC NULLS FIRST, contact ASC NULLS FIRST, month ASC NULLS FIRST,
        day_of_week ASC NULLS FIRST, duration ASC NULLS FIRST, campaign ASC NULLS FIRST, pdays ASC NULLS FIRST,
        previous ASC NULLS FIRST, poutcome ASC NULLS FIRST, emp_var_rate ASC NULLS FIRST,
        cons_price_idx ASC NULLS FIRST, cons_conf_idx ASC NULLS FIRST, euribor3m ASC NULLS FIRST,
        nr_employed ASC NULLS FIRST, y ASC NULLS FIRST) AS _r
    FROM bank_contacts WHERE contact_id IS NOT NULL
  ) WHERE _r = 1
), labelled AS (
  SELECT * FROM latest WHERE y IN ('yes', 'no')
), clean AS (
  SELECT contact_id, CASE WHEN y = 'yes' THEN 1.0 ELSE 0.0 END AS label,
    age::DOUBLE AS age, duration::DOUBLE AS duration, campaign::DOUBLE AS campaign, pdays::DOUBLE AS pdays,
    CASE WHEN isnan(emp_var_rate) THEN NULL ELSE emp_var_rate END AS emp_var_rate,
    previous::DOUBLE AS previous,
    CASE WHEN isnan(cons_price_idx) THEN NULL ELSE cons_price_idx END AS cons_price_idx,
    CASE WHEN isnan(cons_conf_idx) THEN NULL ELSE cons_conf_idx END AS cons_conf_idx,
    CASE WHEN isnan(euribor3m) THEN NULL ELSE euribor3m END AS euribor3m,
    CASE WHEN isnan(nr_employed) THEN NULL ELSE nr_employed END AS nr_employed,
    job, marital, education, credit_default, housing, loan, contact, month, day_of_week, poutcome
  FROM labelled
), med AS (
  SELECT median(age) AS age, median(duration) AS duration, median(campaign) AS campaign, median(pdays) AS pdays,
    median(emp_var_rate) AS emp_var_rate, median(previous) AS previous, median(cons_price_idx) AS cons_price_idx,
    median(cons_conf_idx) AS cons_conf_idx, median(euribor3m) AS euribor3m, median(nr_employed) AS nr_employed
  FROM clean
), filled AS (
  SELECT c.contact_id, c.label,
    coalesce(c.age, m.age) AS age, coalesce(c.duration, m.duration) AS duration,
    coalesce(c.campaign, m.campaign) AS campaign, coalesce(c.pdays, m.pdays) AS pdays,
    coalesce(c.emp_var_rate, m.emp_var_rate) AS emp_var_rate, coalesce(c.previous, m.previous) AS previous,
    coalesce(c.cons_price_idx, m.cons_price_idx) AS cons_price_idx,
    coalesce(c.cons_conf_idx, m.cons_conf_idx) AS cons_conf_idx,
    coalesce(c.euribor3m, m.euribor3m) AS euribor3m, coalesce(c.nr_employed, m.nr_employed) AS nr_employed,
    c.job, c.marital, c.education, c.credit_default, c.housing, c.loan, c.contact, c.month, c.day_of_week,
    c.poutcome
  FROM clean c, med m
)
SELECT contact_id, label, age, duration, campaign, pdays, emp_var_rate, previous, cons_price_idx, cons_conf_idx,
  euribor3m, nr_employed,
  CASE WHEN duration + 1 > 0 THEN log10(duration + 1) END AS log_duration,
  nullif(job, 'unknown') AS job, nullif(marital, 'unknown') AS marital, nullif(education, 'unknown') AS education,
  nullif(credit_default, 'unknown') AS credit_default, nullif(housing, 'unknown') AS housing,
  nullif(loan, 'unknown') AS loan, nullif(contact, 'unknown') AS contact, nullif(month, 'unknown') AS month,
  nullif(day_of_week, 'unknown') AS day_of_week, nullif(poutcome, 'unknown') AS poutcome
FROM filled
