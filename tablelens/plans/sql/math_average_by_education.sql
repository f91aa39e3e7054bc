SELECT parental_level_of_education, avg(math_score) AS avg_math_score
FROM exam_scores
GROUP BY parental_level_of_education
