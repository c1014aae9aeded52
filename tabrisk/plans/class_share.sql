-- Patients and percentage per stroke class.
WITH pt AS (
  SELECT id, any_value(gender) AS gender, any_value(age) AS age, any_value(hypertension) AS hypertension,
    any_value(heart_disease) AS heart_disease, any_value(ever_married) AS ever_married,
    any_value(work_type) AS work_type, any_value(Residence_type) AS Residence_type,
    any_value(avg_glucose_level) AS avg_glucose_level,
    CASE WHEN regexp_matches(trim(any_value(bmi), ' '||chr(9)||chr(10)||chr(13)), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
         THEN CAST(trim(any_value(bmi), ' '||chr(9)||chr(10)||chr(13)) AS DOUBLE) END AS bmi,
    any_value(smoking_status) AS smoking_status, any_value(stroke) AS stroke
  FROM patients GROUP BY id
)
SELECT stroke, count(*)::BIGINT AS patients, 100.0 * count(*) / (SELECT count(*) FROM pt) AS percent
FROM pt GROUP BY stroke
