SELECT CAST(contact_ts AT TIME ZONE 'UTC' AS DATE) AS contact_date, count(*)::BIGINT AS n_rows,
  count(DISTINCT contact_id)::BIGINT AS n_contacts,
  count(*) FILTER (WHERE y = 'yes')::BIGINT AS n_yes,
  max(loaded_ts) AS last_loaded_ts
FROM bank_contacts
GROUP BY ALL
