-- Ten equal-width right-closed risk bins per run, empty bins kept; a constant
-- run is widened by 0.1% each way.
WITH p AS (
  SELECT run_id, patient_id, any_value(stroke) AS stroke, any_value(prediction) AS prediction,
         any_value(probability) AS probability
  FROM run_predictions GROUP BY run_id, patient_id
), r AS (
  SELECT *, CASE WHEN len(probability) >= 2 AND NOT isnan(probability[2]) THEN probability[2] END AS risk
  FROM p
), s AS (
  SELECT run_id, min(risk) AS lo0, max(risk) AS hi0 FROM r WHERE risk IS NOT NULL GROUP BY run_id
), e AS (
  SELECT run_id,
    CASE WHEN lo0 = hi0 THEN lo0 - CASE WHEN lo0 = 0 THEN 0.001 ELSE abs(lo0) * 0.001 END ELSE lo0 END AS lo,
    CASE WHEN lo0 = hi0 THEN hi0 + CASE WHEN lo0 = 0 THEN 0.001 ELSE abs(hi0) * 0.001 END ELSE hi0 END AS hi
  FROM s
), w AS (SELECT *, (hi - lo) / 10 AS w FROM e),
b AS (
  SELECT r.run_id, greatest(1, (SELECT count(*) FROM range(0, 10) t(j) WHERE w.lo + j * w.w < r.risk)) AS bin
  FROM r JOIN w USING (run_id) WHERE r.risk IS NOT NULL
), c AS (SELECT run_id, bin, count(*) AS rows FROM b GROUP BY ALL),
bins AS (SELECT run_id, i AS bin, lo + (i - 1) * w AS lower, lo + i * w AS upper FROM w, range(1, 11) t(i))
SELECT bins.run_id, bins.bin::INTEGER AS bin, lower, upper, coalesce(c.rows, 0)::BIGINT AS rows
FROM bins LEFT JOIN c USING (run_id, bin)
