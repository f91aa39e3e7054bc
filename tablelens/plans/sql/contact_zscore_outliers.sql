WITH long AS (
  SELECT contact_id, loaded_ts, 'duration' AS col_name, duration::DOUBLE AS value FROM bank_contacts
  UNION ALL SELECT contact_id, loaded_ts, 'campaign', campaign::DOUBLE FROM bank_contacts
  UNION ALL SELECT contact_id, loaded_ts, 'age', age::DOUBLE FROM bank_contacts
), stats AS (
  SELECT col_name, avg(value) AS m, stddev_samp(value) AS s FROM long GROUP BY col_name
)
SELECT contact_id, loaded_ts, col_name, value, (value - m) / s AS z
FROM long JOIN stats USING (col_name)
WHERE value IS NOT NULL AND s > 0 AND abs((value - m) / s) > 3
