-- Patients, min and max per measure, equal-width bin and class.
WITH pt AS (
  SELECT id, any_value(gender) AS gender, any_value(age) AS age, any_value(hypertension) AS hypertension,
    any_value(heart_disease) AS heart_disease, any_value(ever_married) AS ever_married,
    any_value(work_type) AS work_type, any_value(Residence_type) AS Residence_type,
    any_value(avg_glucose_level) AS avg_glucose_level,
    CASE WHEN regexp_matches(trim(any_value(bmi), ' '||chr(9)||chr(10)||chr(13)), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
         THEN CAST(trim(any_value(bmi), ' '||chr(9)||chr(10)||chr(13)) AS DOUBLE) END AS bmi,
    any_value(smoking_status) AS smoking_status, any_value(stroke) AS stroke
  FROM patients GROUP BY id
), lm AS (
SELECT 'age' AS column_name, age::DOUBLE AS value, stroke FROM pt WHERE age IS NOT NULL
  UNION ALL SELECT 'avg_glucose_level' AS column_name, avg_glucose_level::DOUBLE AS value, stroke FROM pt WHERE avg_glucose_level IS NOT NULL
  UNION ALL SELECT 'bmi' AS column_name, bmi::DOUBLE AS value, stroke FROM pt WHERE bmi IS NOT NULL
),
s AS (SELECT column_name, min(value) AS lo, max(value) AS hi, (max(value) - min(value)) / 10 AS w FROM lm GROUP BY ALL),
b AS (
  SELECT lm.*, CASE WHEN s.hi = s.lo THEN 1
    ELSE greatest(1, (SELECT count(*) FROM range(0, 10) t(j) WHERE s.lo + j * s.w < lm.value)) END AS bin
  FROM lm JOIN s USING (column_name)
)
SELECT column_name, bin::INTEGER AS bin, stroke, count(*)::BIGINT AS patients, min(value) AS min_value, max(value) AS max_value
FROM b GROUP BY ALL
