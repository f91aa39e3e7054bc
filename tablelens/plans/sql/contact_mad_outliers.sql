WITH long AS (
  SELECT 0 AS data_id, 'age' AS col_name, CASE WHEN isnan(age::DOUBLE) THEN NULL ELSE age::DOUBLE END AS value FROM bank_contacts
  UNION ALL SELECT 1, 'duration', CASE WHEN isnan(duration::DOUBLE) THEN NULL ELSE duration::DOUBLE END FROM bank_contacts
  UNION ALL SELECT 2, 'campaign', CASE WHEN isnan(campaign::DOUBLE) THEN NULL ELSE campaign::DOUBLE END FROM bank_contacts
  UNION ALL SELECT 3, 'pdays', CASE WHEN isnan(pdays::DOUBLE) THEN NULL ELSE pdays::DOUBLE END FROM bank_contacts
  UNION ALL SELECT 4, 'emp_var_rate', CASE WHEN isnan(emp_var_rate::DOUBLE) THEN NULL ELSE emp_var_rate::DOUBLE END FROM bank_contacts
  UNION ALL SELECT 5, 'previous', CASE WHEN isnan(previous::DOUBLE) THEN NULL ELSE previous::DOUBLE END FROM bank_contacts
  UNION ALL SELECT 6, 'cons_price_idx', CASE WHEN isnan(cons_price_idx::DOUBLE) THEN NULL ELSE cons_price_idx::DOUBLE END FROM bank_contacts
  UNION ALL SELECT 7, 'cons_conf_idx', CASE WHEN isnan(cons_conf_idx::DOUBLE) THEN NULL ELSE cons_conf_idx::DOUBLE END FROM bank_contacts
  UNION ALL SELECT 8, 'euribor3m', CASE WHEN isnan(euribor3m::DOUBLE) THEN NULL ELSE euribor3m::DOUBLE END FROM bank_contacts
  UNION ALL SELECT 9, 'nr_employed', CASE WHEN isnan(nr_employed::DOUBLE) THEN NULL ELSE nr_employed::DOUBLE END FROM bank_contacts
), med AS (
  SELECT data_id, median(value) AS median_val FROM long WHERE value IS NOT NULL GROUP BY data_id
), mad AS (
  SELECT data_id, median(abs(value - median_val)) AS mad
  FROM long JOIN med USING (data_id) WHERE value IS NOT NULL GROUP BY data_id
), outl AS (
  SELECT data_id, count(*) FILTER (WHERE mad > 0 AND abs(0.6745 * (value - median_val) / mad) > 3.5) AS outliers
  FROM long JOIN med USING (data_id) JOIN mad USING (data_id) WHERE value IS NOT NULL GROUP BY data_id
), names(data_id, col_name) AS (VALUES (0, 'age'), (1, 'duration'), (2, 'campaign'), (3, 'pdays'), (4, 'emp_var_rate'), (5, 'previous'), (6, 'cons_price_idx'), (7, 'cons_conf_idx'), (8, 'euribor3m'), (9, 'nr_employed'))
SELECT names.col_name, med.median_val, mad.mad, coalesce(outl.outliers, 0)::BIGINT AS outliers
FROM names LEFT JOIN med USING (data_id) LEFT JOIN mad USING (data_id) LEFT JOIN outl USING (data_id)
