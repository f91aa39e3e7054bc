WITH v AS (
  SELECT *, (math_score + reading_score + writing_score) / 3.0 AS average_score FROM exam_scores
), lines AS (
  SELECT 'math_rank' AS report, parental_level_of_education, student_id, math_score::DOUBLE AS score,
    row_number() OVER (PARTITION BY parental_level_of_education ORDER BY math_score DESC NULLS LAST, student_id)::DOUBLE AS result
  FROM v
  UNION ALL
  SELECT 'writing_dense_rank', parental_level_of_education, student_id, writing_score,
    dense_rank() OVER (PARTITION BY parental_level_of_education ORDER BY writing_score DESC NULLS LAST)
  FROM v
  UNION ALL
  SELECT 'writing_percent_rank', parental_level_of_education, student_id, writing_score,
    percent_rank() OVER (PARTITION BY parental_level_of_education ORDER BY writing_score DESC NULLS LAST)
  FROM v
  UNION ALL
  SELECT 'next_by_average', parental_level_of_education, student_id, average_score,
    lead(average_score) OVER (PARTITION BY parental_level_of_education ORDER BY average_score ASC NULLS LAST, student_id)
  FROM v
)
SELECT report,
  row_number() OVER (PARTITION BY report
    ORDER BY parental_level_of_education NULLS LAST, CASE WHEN report = 'next_by_average' THEN result ELSE -score END NULLS LAST,
      student_id NULLS LAST, result NULLS LAST) AS line_no,
  parental_level_of_education, student_id, score, result
FROM lines
ORDER BY report, line_no
