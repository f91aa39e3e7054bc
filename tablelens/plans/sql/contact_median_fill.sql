WITH clean AS (
  SELECT contact_id, loaded_ts,
    CASE WHEN isnan(age::DOUBLE) THEN NULL ELSE age::DOUBLE END AS age,
    CASE WHEN isnan(duration::DOUBLE) THEN NULL ELSE duration::DOUBLE END AS duration,
    CASE WHEN isnan(campaign::DOUBLE) THEN NULL ELSE campaign::DOUBLE END AS campaign,
    CASE WHEN isnan(pdays::DOUBLE) THEN NULL ELSE pdays::DOUBLE END AS pdays,
    CASE WHEN isnan(emp_var_rate::DOUBLE) THEN NULL ELSE emp_var_rate::DOUBLE END AS emp_var_rate,
    CASE WHEN isnan(previous::DOUBLE) THEN NULL ELSE previous::DOUBLE END AS previous,
    CASE WHEN isnan(cons_price_idx::DOUBLE) THEN NULL ELSE cons_price_idx::DOUBLE END AS cons_price_idx,
    CASE WHEN isnan(cons_conf_idx::DOUBLE) THEN NULL ELSE cons_conf_idx::DOUBLE END AS cons_conf_idx,
    CASE WHEN isnan(euribor3m::DOUBLE) THEN NULL ELSE euribor3m::DOUBLE END AS euribor3m,
    CASE WHEN isnan(nr_employed::DOUBLE) THEN NULL ELSE nr_employed::DOUBLE END AS nr_employed
  FROM bank_contacts
), med AS (
  SELECT median(age) AS age, median(duration) AS duration, median(campaign) AS campaign, median(pdays) AS pdays, median(emp_var_rate) AS emp_var_rate, median(previous) AS previous, median(cons_price_idx) AS cons_price_idx, median(cons_conf_idx) AS cons_conf_idx, median(euribor3m) AS euribor3m, median(nr_employed) AS nr_employed FROM clean
)
SELECT c.contact_id, c.loaded_ts,
  coalesce(c.age, m.age) AS age,
  coalesce(c.duration, m.duration) AS duration,
  coalesce(c.campaign, m.campaign) AS campaign,
  coalesce(c.pdays, m.pdays) AS pdays,
  coalesce(c.emp_var_rate, m.emp_var_rate) AS emp_var_rate,
  coalesce(c.previous, m.previous) AS previous,
  coalesce(c.cons_price_idx, m.cons_price_idx) AS cons_price_idx,
  coalesce(c.cons_conf_idx, m.cons_conf_idx) AS cons_conf_idx,
  coalesce(c.euribor3m, m.euribor3m) AS euribor3m,
  coalesce(c.nr_employed, m.nr_employed) AS nr_employed
FROM clean c, med m
