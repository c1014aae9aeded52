-- Weight n / (classes * class count) per complete patient.
WITH pt AS (
  SELECT id, any_value(gender) AS gender, any_value(age) AS age, any_value(hypertension) AS hypertension,
    any_value(heart_disease) AS heart_disease, any_value(ever_married) AS ever_married,
    any_value(work_type) AS work_type, any_value(Residence_type) AS Residence_type,
    any_value(avg_glucose_level) AS avg_glucose_level,
    CASE WHEN regexp_matches(trim(any_value(bmi), ' '||chr(9)||chr(10)||chr(13)), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
         THEN CAST(trim(any_value(bmi), ' '||chr(9)||chr(10)||chr(13)) AS DOUBLE) END AS bmi,
    any_value(smoking_status) AS smoking_status, any_value(stroke) AS stroke
  FROM patients GROUP BY id
), cp AS (SELECT * FROM pt WHERE id IS NOT NULL AND gender IS NOT NULL AND age IS NOT NULL AND hypertension IS NOT NULL AND heart_disease IS NOT NULL AND ever_married IS NOT NULL AND work_type IS NOT NULL AND Residence_type IS NOT NULL AND avg_glucose_level IS NOT NULL AND bmi IS NOT NULL AND smoking_status IS NOT NULL AND stroke IS NOT NULL), c AS (SELECT stroke, count(*) AS nc FROM cp GROUP BY stroke)
SELECT id, stroke, (SELECT count(*) FROM cp) / ((SELECT count(*) FROM c) * nc) AS weight FROM cp JOIN c USING (stroke)
