SELECT student_id, gender, ethnicity, parental_level_of_education, math_score,
  CAST(row_number() OVER (PARTITION BY parental_level_of_education
                          ORDER BY math_score DESC NULLS LAST, student_id ASC) AS INTEGER) AS score_rank
FROM exam_scores
