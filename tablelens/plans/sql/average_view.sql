SELECT *, (math_score + reading_score + writing_score) / 3.0 AS average_score
FROM exam_scores
