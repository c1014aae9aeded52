-- Every run with held-out accuracy, stroke recall, AUC and fit time, ranked per experiment.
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
), b AS (
  SELECT *, coalesce(sum(qs) OVER (PARTITION BY run_id ORDER BY risk
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS q_below
  FROM g
), auc AS (
  SELECT run_id, sum(ps)::BIGINT AS positives, sum(qs)::BIGINT AS negatives,
         CASE WHEN sum(ps) > 0 AND sum(qs) > 0
              THEN sum(ps * (q_below + qs / 2.0)) / (sum(ps) * sum(qs)) END AS auc
  FROM b GROUP BY run_id
), c AS (
  SELECT run_id, count(*) AS n, count_if(stroke = prediction) AS correct,
         count_if(stroke = 1 AND prediction = 1) AS tp, count_if(stroke = 1 AND prediction = 0) AS fn
  FROM r WHERE prediction IS NOT NULL GROUP BY run_id
), j AS (
  SELECT m.run_id, m.experiment_id, m.algorithm, m.params, m.fit_seconds,
         coalesce(c.n, 0)::BIGINT AS rows, c.correct / c.n AS accuracy,
         CASE WHEN c.n IS NULL THEN NULL WHEN c.tp + c.fn = 0 THEN 0.0 ELSE c.tp / (c.tp + c.fn) END AS recall_stroke,
         auc.auc
  FROM model_runs m LEFT JOIN c USING (run_id) LEFT JOIN auc USING (run_id)
)
SELECT *, row_number() OVER (PARTITION BY experiment_id ORDER BY accuracy DESC NULLS LAST, run_id)::INTEGER AS rank
FROM j
