-- Class-1 probability of each distinct exported prediction.
WITH p AS (
  SELECT run_id, patient_id, any_value(stroke) AS stroke, any_value(prediction) AS prediction,
         any_value(probability) AS probability
  FROM run_predictions GROUP BY run_id, patient_id
), r AS (
  SELECT *, CASE WHEN len(probability) >= 2 AND NOT isnan(probability[2]) THEN probability[2] END AS risk
  FROM p
)
SELECT run_id, patient_id, risk, prediction, stroke FROM r
