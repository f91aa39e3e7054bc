WITH labelled AS (
  SELECT *, CASE WHEN y = 'yes' THEN 1.0 ELSE 0.0 END AS label FROM bank_contacts WHERE y IN ('yes', 'no')
), num AS (
  SELECT 0 AS data_id, CASE WHEN isnan(age::DOUBLE) THEN NULL ELSE age::DOUBLE END AS value, label FROM labelled
  UNION ALL SELECT 10 AS data_id, CASE WHEN isnan(duration::DOUBLE) THEN NULL ELSE duration::DOUBLE END AS value, label FROM labelled
  UNION ALL SELECT 11 AS data_id, CASE WHEN isnan(campaign::DOUBLE) THEN NULL ELSE campaign::DOUBLE END AS value, label FROM labelled
  UNION ALL SELECT 12 AS data_id, CASE WHEN isnan(pdays::DOUBLE) THEN NULL ELSE pdays::DOUBLE END AS value, label FROM labelled
  UNION ALL SELECT 13 AS data_id, CASE WHEN isnan(previous::DOUBLE) THEN NULL ELSE previous::DOUBLE END AS value, label FROM labelled
  UNION ALL SELECT 15 AS data_id, CASE WHEN isnan(emp_var_rate::DOUBLE) THEN NULL ELSE emp_var_rate::DOUBLE END AS value, label FROM labelled
  UNION ALL SELECT 16 AS data_id, CASE WHEN isnan(cons_price_idx::DOUBLE) THEN NULL ELSE cons_price_idx::DOUBLE END AS value, label FROM labelled
  UNION ALL SELECT 17 AS data_id, CASE WHEN isnan(cons_conf_idx::DOUBLE) THEN NULL ELSE cons_conf_idx::DOUBLE END AS value, label FROM labelled
  UNION ALL SELECT 18 AS data_id, CASE WHEN isnan(euribor3m::DOUBLE) THEN NULL ELSE euribor3m::DOUBLE END AS value, label FROM labelled
  UNION ALL SELECT 19 AS data_id, CASE WHEN isnan(nr_employed::DOUBLE) THEN NULL ELSE nr_employed::DOUBLE END AS value, label FROM labelled
), txt AS (
  SELECT 1 AS data_id, job AS value, label FROM labelled
  UNION ALL SELECT 2 AS data_id, marital AS value, label FROM labelled
  UNION ALL SELECT 3 AS data_id, education AS value, label FROM labelled
  UNION ALL SELECT 4 AS data_id, credit_default AS value, label FROM labelled
  UNION ALL SELECT 5 AS data_id, housing AS value, label FROM labelled
  UNION ALL SELECT 6 AS data_id, loan AS value, label FROM labelled
  UNION ALL SELECT 7 AS data_id, contact AS value, label FROM labelled
  UNION ALL SELECT 8 AS data_id, month AS value, label FROM labelled
  UNION ALL SELECT 9 AS data_id, day_of_week AS value, label FROM labelled
  UNION ALL SELECT 14 AS data_id, poutcome AS value, label FROM labelled
), num_r2 AS (
  SELECT data_id, count(*) AS n_used,
    CASE WHEN var_samp(value) > 0 AND var_samp(label) > 0
         THEN covar_samp(value, label) * covar_samp(value, label) / (var_samp(value) * var_samp(label)) END AS r2
  FROM num WHERE value IS NOT NULL GROUP BY data_id
), groups AS (
  SELECT data_id, value, count(*) AS n, sum(label) AS yes FROM txt WHERE value IS NOT NULL GROUP BY data_id, value
), tot AS (
  SELECT data_id, sum(n) AS n_all, sum(yes) / sum(n) AS p FROM groups GROUP BY data_id
), txt_r2 AS (
  SELECT data_id, max(n_all) AS n_used,
    CASE WHEN max(n_all * p * (1 - p)) > 0
         THEN sum(n * (yes / n - p) * (yes / n - p)) / max(n_all * p * (1 - p)) END AS r2
  FROM groups JOIN tot USING (data_id) GROUP BY data_id
), both_r2 AS (SELECT * FROM num_r2 UNION ALL SELECT * FROM txt_r2),
names(data_id, col_name) AS (VALUES (0, 'age'), (1, 'job'), (2, 'marital'), (3, 'education'), (4, 'credit_default'), (5, 'housing'), (6, 'loan'), (7, 'contact'), (8, 'month'), (9, 'day_of_week'), (10, 'duration'), (11, 'campaign'), (12, 'pdays'), (13, 'previous'), (14, 'poutcome'), (15, 'emp_var_rate'), (16, 'cons_price_idx'), (17, 'cons_conf_idx'), (18, 'euribor3m'), (19, 'nr_employed'))
SELECT names.col_name, coalesce(n_used, 0)::BIGINT AS n_used, r2 AS r_squared, coalesce(r2 >= 0.01, false) AS selected
FROM names LEFT JOIN both_r2 USING (data_id)
