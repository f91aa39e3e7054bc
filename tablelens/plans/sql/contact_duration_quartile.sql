SELECT contact_id, loaded_ts, duration,
  CAST(ntile(4) OVER (ORDER BY duration DESC NULLS LAST, contact_id ASC NULLS FIRST, loaded_ts ASC NULLS FIRST)
       AS INTEGER) AS quartile
FROM bank_contacts
