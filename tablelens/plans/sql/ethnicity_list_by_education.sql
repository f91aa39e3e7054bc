SELECT parental_level_of_education, string_agg(ethnicity, ',' ORDER BY ethnicity) AS ethnicity_list
FROM exam_scores
GROUP BY parental_level_of_education
