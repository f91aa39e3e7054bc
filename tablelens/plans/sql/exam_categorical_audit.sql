WITH long AS (
  SELECT 0 AS data_id, 'gender' AS col_name, gender AS value FROM exam_scores
  UNION ALL SELECT 1, 'ethnicity', ethnicity FROM exam_scores
  UNION ALL SELECT 2, 'parental_level_of_education', parental_level_of_education FROM exam_scores
  UNION ALL SELECT 3, 'lunch', lunch FROM exam_scores
  UNION ALL SELECT 4, 'test_preparation_course', test_preparation_course FROM exam_scores
), counts AS (
  SELECT data_id, col_name, value, count(*) AS n FROM long GROUP BY data_id, col_name, value
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY data_id ORDER BY n DESC, value ASC) AS r
  FROM counts WHERE value IS NOT NULL
)
SELECT c.data_id::BIGINT AS data_id, c.col_name,
  count(c.value)::BIGINT AS unique_val,
  (SELECT value FROM ranked WHERE ranked.data_id = c.data_id AND r = 1) AS mode_val,
  coalesce(sum(c.n) FILTER (WHERE c.value IS NULL OR c.value = 'unknown'), 0)::BIGINT AS null_val
FROM counts c
GROUP BY c.data_id, c.col_name
