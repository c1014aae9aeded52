-- Patients per level of eight categorical columns, as text, nulls as their own level.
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
SELECT 'gender' AS column_name, CAST(gender AS VARCHAR) AS value FROM pt
  UNION ALL SELECT 'hypertension' AS column_name, CAST(hypertension AS VARCHAR) AS value FROM pt
  UNION ALL SELECT 'heart_disease' AS column_name, CAST(heart_disease AS VARCHAR) AS value FROM pt
  UNION ALL SELECT 'ever_married' AS column_name, CAST(ever_married AS VARCHAR) AS value FROM pt
  UNION ALL SELECT 'work_type' AS column_name, CAST(work_type AS VARCHAR) AS value FROM pt
  UNION ALL SELECT 'Residence_type' AS column_name, CAST(Residence_type AS VARCHAR) AS value FROM pt
  UNION ALL SELECT 'smoking_status' AS column_name, CAST(smoking_status AS VARCHAR) AS value FROM pt
  UNION ALL SELECT 'stroke' AS column_name, CAST(stroke AS VARCHAR) AS value FROM pt
)
SELECT column_name, value, count(*)::BIGINT AS patients FROM l GROUP BY ALL
