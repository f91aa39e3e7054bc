SELECT parental_level_of_education, ethnicity,
  CAST(GROUPING(parental_level_of_education, ethnicity) AS INTEGER) AS level,
  avg(math_score) AS avg_math_score, count(*) AS n_rows
FROM exam_scores
GROUP BY ROLLUP (parental_level_of_education, ethnicity)
