-- ROC curve per run at every distinct risk threshold (risk >= t is positive).
WITH p AS (
  SELECT run_id, patient_id, any_value(stroke) AS stroke, any_value(prediction) AS prediction,
         any_value(probability) AS probability
  FROM run_predictions GROUP BY run_id, patient_id
), r AS (
  SELECT *, CASE WHEN len(probability) >= 2 AND NOT isnan(probability[2]) THEN probability[2] END AS risk
  FROM p
), g AS (
  SELECT run_id, risk, count_if(stroke = 1) AS ps, count_if(stroke = 0) AS qs
  FROM r WHERE risk IS NOT NULL GROUP BY run_id, risk
), t AS (
  SELECT *, sum(ps) OVER (PARTITION BY run_id) AS P, sum(qs) OVER (PARTITION BY run_id) AS N,
         sum(ps) OVER (PARTITION BY run_id ORDER BY risk DESC) AS tp,
         sum(qs) OVER (PARTITION BY run_id ORDER BY risk DESC) AS fp
  FROM g
)
SELECT run_id, risk AS threshold, tp::BIGINT AS tp, fp::BIGINT AS fp, tp / P AS tpr, fp / N AS fpr
FROM t WHERE P > 0 AND N > 0
