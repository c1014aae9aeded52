-- Every exported row's label, prediction and scalar risk.
SELECT run_id, stroke, prediction,
       CASE WHEN len(probability) >= 2 AND NOT isnan(probability[2]) THEN probability[2] END AS risk
FROM run_predictions
