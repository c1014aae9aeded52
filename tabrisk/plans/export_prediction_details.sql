-- Distinct predictions joined to patient features.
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
)
SELECT r.run_id, r.patient_id, pt.age, pt.hypertension, pt.heart_disease, pt.avg_glucose_level, pt.bmi,
       r.prediction, r.risk, r.stroke
FROM r JOIN pt ON pt.id = r.patient_id
