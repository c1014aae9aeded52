-- Distinct levels per text column numbered by first appearance in id order.
WITH pt AS (
  SELECT id, any_value(gender) AS gender, any_value(age) AS age, any_value(hypertension) AS hypertension,
    any_value(heart_disease) AS heart_disease, any_value(ever_married) AS ever_married,
    any_value(work_type) AS work_type, any_value(Residence_type) AS Residence_type,
    any_value(avg_glucose_level) AS avg_glucose_level,
    CASE WHEN regexp_matches(trim(any_value(bmi), ' '||chr(9)||chr(10)||chr(13)), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
         THEN CAST(trim(any_value(bmi), ' '||chr(9)||chr(10)||chr(13)) AS DOUBLE) END AS bmi,
    any_value(smoking_status) AS smoking_status, any_value(stroke) AS stroke
  FROM patients GROUP BY id
), l AS (
SELECT 'gender' AS column_name, gender AS level, id FROM pt
  UNION ALL SELECT 'ever_married' AS column_name, ever_married AS level, id FROM pt
  UNION ALL SELECT 'work_type' AS column_name, work_type AS level, id FROM pt
  UNION ALL SELECT 'Residence_type' AS column_name, Residence_type AS level, id FROM pt
  UNION ALL SELECT 'smoking_status' AS column_name, smoking_status AS level, id FROM pt
), f AS (SELECT column_name, level, min(id) AS first_id FROM l WHERE level IS NOT NULL GROUP BY ALL)
SELECT column_name, level, (row_number() OVER (PARTITION BY column_name ORDER BY first_id, level) - 1)::INTEGER AS position,
       first_id FROM f
