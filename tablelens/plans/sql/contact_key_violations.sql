WITH copies AS (
  SELECT *, count(*) AS _c FROM bank_contacts GROUP BY ALL
)
SELECT contact_id, sum(_c)::BIGINT AS n_rows, count(*)::BIGINT AS n_distinct_rows, contact_id IS NULL AS is_null
FROM copies
GROUP BY contact_id
HAVING sum(_c) >= 2 OR contact_id IS NULL
