WITH v AS (
  SELECT *, (math_score + reading_score + writing_score) / 3.0 AS average_score FROM exam_scores
)
SELECT parental_level_of_education,
  avg(average_score) FILTER (WHERE ethnicity = 'group A') AS group_a,
  avg(average_score) FILTER (WHERE ethnicity = 'group B') AS group_b,
  avg(average_score) FILTER (WHERE ethnicity = 'group C') AS group_c,
  avg(average_score) FILTER (WHERE ethnicity = 'group D') AS group_d,
  avg(average_score) FILTER (WHERE ethnicity = 'group E') AS group_e
FROM v
GROUP BY parental_level_of_education
