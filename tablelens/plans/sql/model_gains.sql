WITH pred AS (
  SELECT * FROM (
    SELECT lower(model_name) AS model_name, contact_id, lower(predicted_value) AS predicted_value, probability,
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
), banded AS (
  SELECT model_name, actual_value = 'yes' AS hit,
    ntile(10) OVER (PARTITION BY model_name
                    ORDER BY CASE WHEN predicted_value = 'yes' THEN probability ELSE 1 - probability END DESC, contact_id) AS decile
  FROM pred JOIN actual USING (contact_id)
), bands AS (
  SELECT model_name, decile::INTEGER AS decile, count(*) AS n_cases, (count(*) FILTER (WHERE hit)) AS n_yes
  FROM banded GROUP BY ALL
)
SELECT model_name, decile, n_cases, n_yes,
  sum(n_yes) OVER (PARTITION BY model_name ORDER BY decile) / nullif(sum(n_yes) OVER (PARTITION BY model_name), 0)::DOUBLE AS cum_yes_share,
  (n_yes / n_cases) / nullif(sum(n_yes) OVER (PARTITION BY model_name) / sum(n_cases) OVER (PARTITION BY model_name), 0) AS lift
FROM bands
