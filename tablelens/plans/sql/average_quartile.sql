WITH v AS (
  SELECT *, (math_score + reading_score + writing_score) / 3.0 AS average_score FROM exam_scores
)
SELECT student_id, ethnicity, average_score,
  CAST(ntile(4) OVER (ORDER BY average_score DESC NULLS LAST, student_id ASC, ethnicity ASC) AS INTEGER) AS quartile
FROM v
