-- Per-class metrics, accuracy, macro and weighted averages per run.
WITH p AS (
  SELECT run_id, patient_id, any_value(stroke) AS stroke, any_value(prediction) AS prediction,
         any_value(probability) AS probability
  FROM run_predictions GROUP BY run_id, patient_id
), r AS (
  SELECT *, CASE WHEN len(probability) >= 2 AND NOT isnan(probability[2]) THEN probability[2] END AS risk
  FROM p
), c AS (
  SELECT run_id, count(*) AS n, count_if(stroke = prediction) AS correct,
    count_if(stroke = 0 AND prediction = 0) AS c00, count_if(stroke = 0 AND prediction = 1) AS c01,
    count_if(stroke = 1 AND prediction = 0) AS c10, count_if(stroke = 1 AND prediction = 1) AS c11
  FROM r WHERE prediction IS NOT NULL GROUP BY run_id
), m AS (
  SELECT *,
    CASE WHEN c00 + c10 = 0 THEN 0.0 ELSE c00 / (c00 + c10) END AS p0,
    CASE WHEN c00 + c01 = 0 THEN 0.0 ELSE c00 / (c00 + c01) END AS r0,
    CASE WHEN c11 + c01 = 0 THEN 0.0 ELSE c11 / (c11 + c01) END AS p1,
    CASE WHEN c11 + c10 = 0 THEN 0.0 ELSE c11 / (c11 + c10) END AS r1,
    c00 + c01 AS s0, c10 + c11 AS s1
  FROM c
), f AS (
  SELECT *, CASE WHEN p0 + r0 = 0 THEN 0.0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0,
            CASE WHEN p1 + r1 = 0 THEN 0.0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1
  FROM m
)
SELECT run_id, '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1, s0::BIGINT AS support FROM f
UNION ALL SELECT run_id, '1', p1, r1, f1, s1::BIGINT FROM f
UNION ALL SELECT run_id, 'accuracy', NULL, NULL, correct / n, n::BIGINT FROM f
UNION ALL SELECT run_id, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n::BIGINT FROM f
UNION ALL SELECT run_id, 'weighted avg', (p0 * s0 + p1 * s1) / n, (r0 * s0 + r1 * s1) / n,
                 (f0 * s0 + f1 * s1) / n, n::BIGINT FROM f
