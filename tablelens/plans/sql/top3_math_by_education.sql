SELECT * FROM (
  SELECT parental_level_of_education,
    CAST(row_number() OVER (PARTITION BY parental_level_of_education
                            ORDER BY math_score DESC, student_id ASC) AS INTEGER) AS score_rank,
    student_id, gender, ethnicity, math_score
  FROM exam_scores
  WHERE math_score IS NOT NULL
) WHERE score_rank <= 3
