WITH versions AS (
  SELECT *, lead(loaded_ts) OVER (PARTITION BY contact_id ORDER BY loaded_ts) AS until FROM (
    SELECT *, row_number() OVER (
      PARTITION BY contact_id, loaded_ts
      ORDER BY (y IS NULL) ASC,
        client_id ASC NULLS FIRST, contact_ts ASC NULLS FIRST, age ASC NULLS FIRST, job ASC NULLS FIRST,
        marital ASC NULLS FIRST, education ASC NULLS FIRST, credit_default ASC NULLS FIRST,
        housing ASC NULLS FIRST, loan ASC NULLS FIRST, contact ASC NULLS FIRST, month ASC NULLS FIRST,
        day_of_week ASC NULLS FIRST, duration ASC NULLS FIRST, campaign ASC NULLS FIRST, pdays ASC NULLS FIRST,
        previous ASC NULLS FIRST, poutcome ASC NULLS FIRST, emp_var_rate ASC NULLS FIRST,
        cons_price_idx ASC NULLS FIRST, cons_conf_idx ASC NULLS FIRST, euribor3m ASC NULLS FIRST,
        nr_employed ASC NULLS FIRST, y ASC NULLS FIRST) AS _r
    FROM bank_contacts WHERE contact_id IS NOT NULL
  ) WHERE _r = 1
)
SELECT c.contact_id, c.client_id, c.contact_ts,
  CASE WHEN c.client_id <> 700000000001 THEN count(k.contact_id) END AS n_earlier,
  CASE WHEN c.client_id <> 700000000001 THEN count(k.contact_id) FILTER (WHERE k.y = 'yes') END AS n_earlier_yes,
  CASE WHEN c.client_id <> 700000000001 THEN count(k.contact_id) FILTER (WHERE k.y = 'no') END AS n_earlier_no,
  (epoch_us(c.contact_ts) - epoch_us(max(k.contact_ts))) / 86400000000.0 AS days_since_last
FROM versions c LEFT JOIN versions k
  ON k.client_id = c.client_id AND k.contact_id <> c.contact_id AND c.client_id <> 700000000001
  AND k.loaded_ts < c.contact_ts AND (k.until IS NULL OR k.until >= c.contact_ts)
WHERE c.until IS NULL
GROUP BY c.contact_id, c.client_id, c.contact_ts
