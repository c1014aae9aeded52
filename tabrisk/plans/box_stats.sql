-- Quartiles, 1.5 IQR whiskers and outlier count per measure.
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
q AS (
  SELECT column_name, count(*)::BIGINT AS count, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
         quantile_cont(value, 0.75) AS q3 FROM lm GROUP BY column_name
), f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.column_name, f.count, f.q1, f.median, f.q3, f.iqr,
       min(value) FILTER (WHERE value >= lo) AS lower_whisker, max(value) FILTER (WHERE value <= hi) AS upper_whisker,
       count_if(value < lo OR value > hi)::BIGINT AS outliers
FROM f JOIN lm USING (column_name) GROUP BY f.column_name, f.count, f.q1, f.median, f.q3, f.iqr
