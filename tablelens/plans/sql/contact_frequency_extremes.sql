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
), names AS (
  SELECT DISTINCT data_id, col_name FROM long
), counts AS (
  SELECT data_id, value, count(*) AS n FROM long WHERE value IS NOT NULL GROUP BY data_id, value
), most AS (
  SELECT data_id, value, n FROM (
    SELECT *, row_number() OVER (PARTITION BY data_id ORDER BY n DESC, value ASC) AS r FROM counts) WHERE r = 1
), least AS (
  SELECT data_id, value, n FROM (
    SELECT *, row_number() OVER (PARTITION BY data_id ORDER BY n ASC, value ASC) AS r FROM counts) WHERE r = 1
)
SELECT names.col_name, most.value AS most_value, coalesce(most.n, 0)::BIGINT AS most_rows,
  least.value AS least_value, coalesce(least.n, 0)::BIGINT AS least_rows
FROM names LEFT JOIN most USING (data_id) LEFT JOIN least USING (data_id)
