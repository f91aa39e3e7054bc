WITH pred AS (
  SELECT model_name, contact_id, predicted_value FROM (
    SELECT lower(model_name) AS model_name, contact_id, lower(predicted_value) AS predicted_value,
      row_number() OVER (PARTITION BY lower(model_name), contact_id
                         ORDER BY probability DESC, lower(predicted_value) ASC) AS r
    FROM contact_scores WHERE probability IS NOT NULL
  ) WHERE r = 1
), actual AS (
  SELECT contact_id, actual_value FROM (
    SELECT contact_id, lower(y) AS actual_value,
      row_number() OVER (PARTITION BY contact_id ORDER BY loaded_ts DESC, lower(y) ASC) AS r
    FROM bank_contacts WHERE y IS NOT NULL
  ) WHERE r = 1
)
SELECT model_name, count(*)::BIGINT AS n_cases,
  count(*) FILTER (WHERE actual_value = predicted_value)::BIGINT AS n_correct,
  round(count(*) FILTER (WHERE actual_value = predicted_value) / count(*), 4) AS accuracy
FROM pred JOIN actual USING (contact_id)
GROUP BY model_name
