-- Predictions per run and tier with their share.
WITH p AS (
  SELECT run_id, patient_id, any_value(stroke) AS stroke, any_value(prediction) AS prediction,
         any_value(probability) AS probability
  FROM run_predictions GROUP BY run_id, patient_id
), r AS (
  SELECT *, CASE WHEN len(probability) >= 2 AND NOT isnan(probability[2]) THEN probability[2] END AS risk
  FROM p
), t AS (SELECT run_id, CASE WHEN risk IS NULL THEN 'Unknown' WHEN risk > 0.8 THEN 'High' WHEN risk > 0.5 THEN 'Medium' ELSE 'Low' END AS risk_tier FROM r),
c AS (SELECT run_id, risk_tier, count(*) AS rows FROM t GROUP BY ALL)
SELECT c.run_id, m.algorithm, c.risk_tier, c.rows::BIGINT AS rows,
       c.rows / sum(c.rows) OVER (PARTITION BY c.run_id) AS share
FROM c LEFT JOIN model_runs m USING (run_id)
