-- Four (true, predicted) cells per run, empty cells as 0.
WITH p AS (
  SELECT run_id, patient_id, any_value(stroke) AS stroke, any_value(prediction) AS prediction,
         any_value(probability) AS probability
  FROM run_predictions GROUP BY run_id, patient_id
), r AS (
  SELECT *, CASE WHEN len(probability) >= 2 AND NOT isnan(probability[2]) THEN probability[2] END AS risk
  FROM p
), runs AS (SELECT DISTINCT run_id FROM r WHERE prediction IS NOT NULL),
grid AS (SELECT run_id, s AS stroke, q AS predicted FROM runs, (VALUES (0), (1)) a(s), (VALUES (0), (1)) b(q))
SELECT g.run_id, g.stroke::INTEGER AS stroke, g.predicted::INTEGER AS predicted,
       (SELECT count(*) FROM r WHERE r.run_id = g.run_id AND r.stroke = g.stroke
          AND r.prediction = g.predicted)::BIGINT AS rows
FROM grid g
