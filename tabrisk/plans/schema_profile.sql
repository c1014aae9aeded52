-- Column, position, type and non-null count, with the row count.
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
SELECT 'id' AS column_name, 1::INTEGER AS position, 'bigint' AS data_type, count(id)::BIGINT AS non_null, count(*)::BIGINT AS rows FROM pt
UNION ALL SELECT 'gender' AS column_name, 2::INTEGER AS position, 'string' AS data_type, count(gender)::BIGINT AS non_null, count(*)::BIGINT AS rows FROM pt
UNION ALL SELECT 'age' AS column_name, 3::INTEGER AS position, 'double' AS data_type, count(age)::BIGINT AS non_null, count(*)::BIGINT AS rows FROM pt
UNION ALL SELECT 'hypertension' AS column_name, 4::INTEGER AS position, 'int' AS data_type, count(hypertension)::BIGINT AS non_null, count(*)::BIGINT AS rows FROM pt
UNION ALL SELECT 'heart_disease' AS column_name, 5::INTEGER AS position, 'int' AS data_type, count(heart_disease)::BIGINT AS non_null, count(*)::BIGINT AS rows FROM pt
UNION ALL SELECT 'ever_married' AS column_name, 6::INTEGER AS position, 'string' AS data_type, count(ever_married)::BIGINT AS non_null, count(*)::BIGINT AS rows FROM pt
UNION ALL SELECT 'work_type' AS column_name, 7::INTEGER AS position, 'string' AS data_type, count(work_type)::BIGINT AS non_null, count(*)::BIGINT AS rows FROM pt
UNION ALL SELECT 'Residence_type' AS column_name, 8::INTEGER AS position, 'string' AS data_type, count(Residence_type)::BIGINT AS non_null, count(*)::BIGINT AS rows FROM pt
UNION ALL SELECT 'avg_glucose_level' AS column_name, 9::INTEGER AS position, 'double' AS data_type, count(avg_glucose_level)::BIGINT AS non_null, count(*)::BIGINT AS rows FROM pt
UNION ALL SELECT 'bmi' AS column_name, 10::INTEGER AS position, 'double' AS data_type, count(bmi)::BIGINT AS non_null, count(*)::BIGINT AS rows FROM pt
UNION ALL SELECT 'smoking_status' AS column_name, 11::INTEGER AS position, 'string' AS data_type, count(smoking_status)::BIGINT AS non_null, count(*)::BIGINT AS rows FROM pt
UNION ALL SELECT 'stroke' AS column_name, 12::INTEGER AS position, 'int' AS data_type, count(stroke)::BIGINT AS non_null, count(*)::BIGINT AS rows FROM pt
