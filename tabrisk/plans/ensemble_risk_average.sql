-- Mean risk per experiment and patient over its runs, classified at 0.5.
WITH p AS (
  SELECT run_id, patient_id, any_value(stroke) AS stroke, any_value(prediction) AS prediction,
         any_value(probability) AS probability
  FROM run_predictions GROUP BY run_id, patient_id
), r AS (
  SELECT *, CASE WHEN len(probability) >= 2 AND NOT isnan(probability[2]) THEN probability[2] END AS risk
  FROM p
), j AS (SELECT m.experiment_id, r.* FROM r JOIN model_runs m USING (run_id) WHERE r.risk IS NOT NULL)
SELECT experiment_id, patient_id, count(*)::BIGINT AS runs, avg(risk) AS mean_risk,
       (avg(risk) > 0.5)::INTEGER AS prediction, max(stroke) AS stroke
FROM j GROUP BY experiment_id, patient_id
