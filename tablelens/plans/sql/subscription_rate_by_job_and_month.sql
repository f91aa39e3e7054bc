SELECT job,
  avg(CASE WHEN y = 'yes' THEN 1.0 ELSE 0.0 END) FILTER (WHERE month = 'jan' AND y IS NOT NULL) AS jan,
  avg(CASE WHEN y = 'yes' THEN 1.0 ELSE 0.0 END) FILTER (WHERE month = 'feb' AND y IS NOT NULL) AS feb,
  avg(CASE WHEN y = 'yes' THEN 1.0 ELSE 0.0 END) FILTER (WHERE month = 'mar' AND y IS NOT NULL) AS mar,
  avg(CASE WHEN y = 'yes' THEN 1.0 ELSE 0.0 END) FILTER (WHERE month = 'apr' AND y IS NOT NULL) AS apr,
  avg(CASE WHEN y = 'yes' THEN 1.0 ELSE 0.0 END) FILTER (WHERE month = 'may' AND y IS NOT NULL) AS may,
  avg(CASE WHEN y = 'yes' THEN 1.0 ELSE 0.0 END) FILTER (WHERE month = 'jun' AND y IS NOT NULL) AS jun,
  avg(CASE WHEN y = 'yes' THEN 1.0 ELSE 0.0 END) FILTER (WHERE month = 'jul' AND y IS NOT NULL) AS jul,
  avg(CASE WHEN y = 'yes' THEN 1.0 ELSE 0.0 END) FILTER (WHERE month = 'aug' AND y IS NOT NULL) AS aug,
  avg(CASE WHEN y = 'yes' THEN 1.0 ELSE 0.0 END) FILTER (WHERE month = 'sep' AND y IS NOT NULL) AS sep,
  avg(CASE WHEN y = 'yes' THEN 1.0 ELSE 0.0 END) FILTER (WHERE month = 'oct' AND y IS NOT NULL) AS oct,
  avg(CASE WHEN y = 'yes' THEN 1.0 ELSE 0.0 END) FILTER (WHERE month = 'nov' AND y IS NOT NULL) AS nov,
  avg(CASE WHEN y = 'yes' THEN 1.0 ELSE 0.0 END) FILTER (WHERE month = 'dec' AND y IS NOT NULL) AS dec
FROM bank_contacts
GROUP BY job
