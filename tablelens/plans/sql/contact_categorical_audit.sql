WITH long AS (
  SELECT 0 AS data_id, 'job' AS col_name, job AS value FROM bank_contacts
  UNION ALL SELECT 1, 'marital', marital FROM bank_contacts
  UNION ALL SELECT 2, 'education', education FROM bank_contacts
  UNION ALL SELECT 3, 'credit_default', credit_default FROM bank_contacts
  UNION ALL SELECT 4, 'housing', housing FROM bank_contacts
  UNION ALL SELECT 5, 'loan', loan FROM bank_contacts
  UNION ALL SELECT 6, 'contact', contact FROM bank_contacts
  UNION ALL SELECT 7, 'month', month FROM bank_contacts
  UNION ALL SELECT 8, 'day_of_week', day_of_week FROM bank_contacts
  UNION ALL SELECT 9, 'poutcome', poutcome FROM bank_contacts
  UNION ALL SELECT 10, 'y', y FROM bank_contacts
), counts AS (
  SELECT data_id, col_name, value, count(*) AS n FROM long GROUP BY data_id, col_name, value
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY data_id ORDER BY n DESC, value ASC) AS r
  FROM counts WHERE value IS NOT NULL
)
SELECT c.data_id::BIGINT AS data_id, c.col_name,
  count(c.value)::BIGINT AS unique_val,
  (SELECT value FROM ranked WHERE ranked.data_id = c.data_id AND r = 1) AS mode_val,
  coalesce(sum(c.n) FILTER (WHERE c.value IS NULL OR c.value = 'unknown'), 0)::BIGINT AS null_val
FROM counts c
GROUP BY c.data_id, c.col_name
