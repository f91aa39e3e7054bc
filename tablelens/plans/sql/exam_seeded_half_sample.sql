SELECT *, (math_score + reading_score + writing_score) / 3.0 AS average_score
FROM exam_scores
WHERE student_id IS NOT NULL
  AND CAST(concat('0x', substr(md5(concat('124:', CAST(student_id AS VARCHAR))), 1, 8)) AS BIGINT) < 2147483648
