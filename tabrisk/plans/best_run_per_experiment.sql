-- Per experiment, the run with the highest AUC and the runner-up AUC.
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
), j AS (
  SELECT m.experiment_id, m.run_id, m.algorithm, m.params, auc.auc,
         row_number() OVER (PARTITION BY m.experiment_id ORDER BY auc.auc DESC, m.run_id) AS rn
  FROM model_runs m JOIN auc USING (run_id) WHERE auc.auc IS NOT NULL
)
SELECT experiment_id, run_id, algorithm, params, auc,
       (SELECT auc FROM j j2 WHERE j2.experiment_id = j.experiment_id AND j2.rn = 2) AS runner_up_auc
FROM j WHERE rn = 1
