-- The 30 highest-risk patients of each run with tier and key features.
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
), t AS (
  SELECT r.*, row_number() OVER (PARTITION BY run_id ORDER BY risk DESC NULLS LAST, patient_id) AS rank
  FROM r
)
SELECT t.run_id, t.rank::INTEGER AS rank, t.patient_id, t.risk,
       CASE WHEN t.risk IS NULL THEN 'Unknown' WHEN t.risk > 0.8 THEN 'High' WHEN t.risk > 0.5 THEN 'Medium' ELSE 'Low' END AS risk_tier,
       t.prediction, t.stroke, pt.age, pt.avg_glucose_level, pt.bmi
FROM t LEFT JOIN pt ON pt.id = t.patient_id WHERE t.rank <= 30
