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
)
SELECT client_id, contact_id, contact_ts,
  row_number() OVER w AS contact_seq,
  count(*) OVER (PARTITION BY client_id) AS n_client_contacts,
  lead(contact_id) OVER w AS next_contact_id,
  lead(contact_ts) OVER w AS next_contact_ts,
  (epoch_us(lead(contact_ts) OVER w) - epoch_us(contact_ts)) / 86400000000.0 AS gap_days
FROM latest
WINDOW w AS (PARTITION BY client_id ORDER BY contact_ts ASC, contact_id ASC)
