-- Missing values (null or NaN) per column and their share of rows.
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
SELECT 'id' AS column_name, count_if(id IS NULL)::BIGINT AS missing, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count_if(id IS NULL) / count(*) END AS percent FROM pt
UNION ALL SELECT 'gender' AS column_name, count_if(gender IS NULL)::BIGINT AS missing, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count_if(gender IS NULL) / count(*) END AS percent FROM pt
UNION ALL SELECT 'age' AS column_name, count_if(age IS NULL OR isnan(age))::BIGINT AS missing, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count_if(age IS NULL OR isnan(age)) / count(*) END AS percent FROM pt
UNION ALL SELECT 'hypertension' AS column_name, count_if(hypertension IS NULL)::BIGINT AS missing, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count_if(hypertension IS NULL) / count(*) END AS percent FROM pt
UNION ALL SELECT 'heart_disease' AS column_name, count_if(heart_disease IS NULL)::BIGINT AS missing, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count_if(heart_disease IS NULL) / count(*) END AS percent FROM pt
UNION ALL SELECT 'ever_married' AS column_name, count_if(ever_married IS NULL)::BIGINT AS missing, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count_if(ever_married IS NULL) / count(*) END AS percent FROM pt
UNION ALL SELECT 'work_type' AS column_name, count_if(work_type IS NULL)::BIGINT AS missing, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count_if(work_type IS NULL) / count(*) END AS percent FROM pt
UNION ALL SELECT 'Residence_type' AS column_name, count_if(Residence_type IS NULL)::BIGINT AS missing, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count_if(Residence_type IS NULL) / count(*) END AS percent FROM pt
UNION ALL SELECT 'avg_glucose_level' AS column_name, count_if(avg_glucose_level IS NULL OR isnan(avg_glucose_level))::BIGINT AS missing, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count_if(avg_glucose_level IS NULL OR isnan(avg_glucose_level)) / count(*) END AS percent FROM pt
UNION ALL SELECT 'bmi' AS column_name, count_if(bmi IS NULL OR isnan(bmi))::BIGINT AS missing, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count_if(bmi IS NULL OR isnan(bmi)) / count(*) END AS percent FROM pt
UNION ALL SELECT 'smoking_status' AS column_name, count_if(smoking_status IS NULL)::BIGINT AS missing, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count_if(smoking_status IS NULL) / count(*) END AS percent FROM pt
UNION ALL SELECT 'stroke' AS column_name, count_if(stroke IS NULL)::BIGINT AS missing, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count_if(stroke IS NULL) / count(*) END AS percent FROM pt
