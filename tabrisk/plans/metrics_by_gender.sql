-- Accuracy, stroke recall, precision and AUC per run and gender.
WITH p AS (
  SELECT run_id, patient_id, any_value(stroke) AS stroke, any_value(prediction) AS prediction,
         any_value(probability) AS probability
  FROM run_predictions GROUP BY run_id, patient_id
), r AS (
  SELECT *, CASE WHEN len(probability) >= 2 AND NOT isnan(probability[2]) THEN probability[2] END AS risk
  FROM p
), pt AS (
  SELECT id, any_value(gender) AS gender, any_value(age) AS age, any_value(hypertension) AS hypertension,
    any_value(heart_disease) AS heart_disease, any_value(ever_married) AS ever_married,
    any_value(work_type) AS work_type, any_value(Residence_type) AS Residence_type,
    any_value(avg_glucose_level) AS avg_glucose_level,
    CASE WHEN regexp_matches(trim(any_value(bmi), ' '||chr(9)||chr(10)||chr(13)), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
         THEN CAST(trim(any_value(bmi), ' '||chr(9)||chr(10)||chr(13)) AS DOUBLE) END AS bmi,
    any_value(smoking_status) AS smoking_status, any_value(stroke) AS stroke
  FROM patients GROUP BY id
), j AS (SELECT r.*, pt.gender FROM r JOIN pt ON pt.id = r.patient_id),
a AS (
  SELECT run_id, gender, count(*) AS rows, count_if(stroke = 1) AS positives,
    count_if(prediction IS NOT NULL) AS scored, count_if(stroke = prediction) AS correct,
    count_if(stroke = 1 AND prediction = 1) AS tp, count_if(stroke = 0 AND prediction = 1) AS fp,
    count_if(stroke = 1 AND prediction = 0) AS fn
  FROM j GROUP BY run_id, gender
), g AS (
  SELECT run_id, gender, risk, count_if(stroke = 1) AS ps, count_if(stroke = 0) AS qs
  FROM j WHERE risk IS NOT NULL GROUP BY ALL
), b AS (
  SELECT *, coalesce(sum(qs) OVER (PARTITION BY run_id, gender ORDER BY risk
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS q_below FROM g
), auc AS (
  SELECT run_id, gender, CASE WHEN sum(ps) > 0 AND sum(qs) > 0
         THEN sum(ps * (q_below + qs / 2.0)) / (sum(ps) * sum(qs)) END AS auc
  FROM b GROUP BY ALL
)
SELECT a.run_id, a.gender, a.rows::BIGINT AS rows, a.positives::BIGINT AS positives,
  CASE WHEN scored > 0 THEN correct / scored END AS accuracy,
  CASE WHEN scored > 0 THEN CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END END AS recall_stroke,
  CASE WHEN scored > 0 THEN CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END END AS precision_stroke,
  auc.auc
FROM a LEFT JOIN auc USING (run_id, gender)
