SELECT *
FROM bank_contacts
WHERE job IS NOT NULL AND job <> 'unknown'
  AND marital IS NOT NULL AND marital <> 'unknown'
  AND education IS NOT NULL AND education <> 'unknown'
  AND credit_default IS NOT NULL AND credit_default <> 'unknown'
  AND housing IS NOT NULL AND housing <> 'unknown'
  AND loan IS NOT NULL AND loan <> 'unknown'
  AND contact IS NOT NULL AND contact <> 'unknown'
  AND month IS NOT NULL AND month <> 'unknown'
  AND day_of_week IS NOT NULL AND day_of_week <> 'unknown'
  AND poutcome IS NOT NULL AND poutcome <> 'unknown'
