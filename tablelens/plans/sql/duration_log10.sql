SELECT contact_id, loaded_ts, duration,
  CASE WHEN duration + 1 > 0 THEN log10(duration + 1.0) END AS log_duration
FROM bank_contacts
