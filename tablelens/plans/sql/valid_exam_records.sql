SELECT DISTINCT *
FROM exam_scores
WHERE student_id IS NOT NULL
  AND math_score BETWEEN 0 AND 100
  AND reading_score BETWEEN 0 AND 100
  AND writing_score BETWEEN 0 AND 100
