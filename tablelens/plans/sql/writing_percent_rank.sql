SELECT student_id, gender, ethnicity, parental_level_of_education, writing_score,
  percent_rank() OVER (PARTITION BY parental_level_of_education
                       ORDER BY writing_score DESC NULLS LAST) AS percent_rank
FROM exam_scores
