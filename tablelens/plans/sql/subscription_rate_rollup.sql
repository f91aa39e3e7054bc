SELECT month, day_of_week, CAST(GROUPING(month, day_of_week) AS INTEGER) AS level,
  count(*)::BIGINT AS n_rows, count(y)::BIGINT AS n_known,
  count(*) FILTER (WHERE y = 'yes')::BIGINT AS n_yes,
  CASE WHEN count(y) > 0 THEN (count(*) FILTER (WHERE y = 'yes')) / count(y) END AS yes_rate
FROM bank_contacts
GROUP BY ROLLUP (month, day_of_week)
