-- Repeats, unusable probabilities and inconsistent predictions per run.
WITH d AS (
  SELECT run_id, patient_id, count(*) AS copies, any_value(probability) AS probability,
         any_value(prediction) AS prediction
  FROM run_predictions GROUP BY run_id, patient_id
), x AS (
  SELECT *, CASE WHEN len(probability) >= 2 AND NOT isnan(probability[2]) THEN probability[2] END AS risk FROM d
), a AS (
  SELECT run_id, sum(copies) AS rows, sum(copies - 1) AS repeated,
    count_if(probability IS NULL) AS null_probability,
    count_if(probability IS NOT NULL AND len(probability) < 2) AS short_probability,
    count_if(len(probability) >= 2 AND isnan(probability[2])) AS nan_risk,
    count_if(prediction IS NULL) AS null_prediction,
    count_if(risk IS NOT NULL AND prediction IS NOT NULL AND
             ((prediction = 1.0 AND risk <= 0.5) OR (prediction = 0.0 AND risk > 0.5))) AS inconsistent
  FROM x GROUP BY run_id
), ids AS (SELECT run_id FROM a UNION SELECT run_id FROM model_runs)
SELECT ids.run_id, coalesce(rows, 0)::BIGINT AS rows, coalesce(repeated, 0)::BIGINT AS repeated,
  coalesce(null_probability, 0)::BIGINT AS null_probability,
  coalesce(short_probability, 0)::BIGINT AS short_probability, coalesce(nan_risk, 0)::BIGINT AS nan_risk,
  coalesce(null_prediction, 0)::BIGINT AS null_prediction, coalesce(inconsistent, 0)::BIGINT AS inconsistent,
  ids.run_id NOT IN (SELECT run_id FROM model_runs) AS unknown_run
FROM ids LEFT JOIN a USING (run_id)
