WITH v AS (
  SELECT *, (math_score + reading_score + writing_score) / 3.0 AS average_score FROM exam_scores
)
SELECT student_id, ethnicity, parental_level_of_education, math_score, writing_score, average_score,
  lead(ethnicity) OVER w AS lead_ethnicity,
  lead(average_score) OVER w AS lead_average_score
FROM v
WINDOW w AS (PARTITION BY parental_level_of_education ORDER BY average_score ASC NULLS LAST, student_id ASC)
