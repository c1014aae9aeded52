-- Count, mean, sample std, min, interpolated quartiles and max per numeric column.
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
SELECT 'age' AS column_name, count(age)::BIGINT AS count, avg(age::DOUBLE) AS mean,
  CASE WHEN count(age) >= 2 THEN stddev_samp(age::DOUBLE) END AS std, min(age)::DOUBLE AS min,
  quantile_cont(age::DOUBLE, 0.25) AS p25, quantile_cont(age::DOUBLE, 0.5) AS median,
  quantile_cont(age::DOUBLE, 0.75) AS p75, max(age)::DOUBLE AS max FROM pt
UNION ALL SELECT 'hypertension' AS column_name, count(hypertension)::BIGINT AS count, avg(hypertension::DOUBLE) AS mean,
  CASE WHEN count(hypertension) >= 2 THEN stddev_samp(hypertension::DOUBLE) END AS std, min(hypertension)::DOUBLE AS min,
  quantile_cont(hypertension::DOUBLE, 0.25) AS p25, quantile_cont(hypertension::DOUBLE, 0.5) AS median,
  quantile_cont(hypertension::DOUBLE, 0.75) AS p75, max(hypertension)::DOUBLE AS max FROM pt
UNION ALL SELECT 'heart_disease' AS column_name, count(heart_disease)::BIGINT AS count, avg(heart_disease::DOUBLE) AS mean,
  CASE WHEN count(heart_disease) >= 2 THEN stddev_samp(heart_disease::DOUBLE) END AS std, min(heart_disease)::DOUBLE AS min,
  quantile_cont(heart_disease::DOUBLE, 0.25) AS p25, quantile_cont(heart_disease::DOUBLE, 0.5) AS median,
  quantile_cont(heart_disease::DOUBLE, 0.75) AS p75, max(heart_disease)::DOUBLE AS max FROM pt
UNION ALL SELECT 'avg_glucose_level' AS column_name, count(avg_glucose_level)::BIGINT AS count, avg(avg_glucose_level::DOUBLE) AS mean,
  CASE WHEN count(avg_glucose_level) >= 2 THEN stddev_samp(avg_glucose_level::DOUBLE) END AS std, min(avg_glucose_level)::DOUBLE AS min,
  quantile_cont(avg_glucose_level::DOUBLE, 0.25) AS p25, quantile_cont(avg_glucose_level::DOUBLE, 0.5) AS median,
  quantile_cont(avg_glucose_level::DOUBLE, 0.75) AS p75, max(avg_glucose_level)::DOUBLE AS max FROM pt
UNION ALL SELECT 'bmi' AS column_name, count(bmi)::BIGINT AS count, avg(bmi::DOUBLE) AS mean,
  CASE WHEN count(bmi) >= 2 THEN stddev_samp(bmi::DOUBLE) END AS std, min(bmi)::DOUBLE AS min,
  quantile_cont(bmi::DOUBLE, 0.25) AS p25, quantile_cont(bmi::DOUBLE, 0.5) AS median,
  quantile_cont(bmi::DOUBLE, 0.75) AS p75, max(bmi)::DOUBLE AS max FROM pt
UNION ALL SELECT 'stroke' AS column_name, count(stroke)::BIGINT AS count, avg(stroke::DOUBLE) AS mean,
  CASE WHEN count(stroke) >= 2 THEN stddev_samp(stroke::DOUBLE) END AS std, min(stroke)::DOUBLE AS min,
  quantile_cont(stroke::DOUBLE, 0.25) AS p25, quantile_cont(stroke::DOUBLE, 0.5) AS median,
  quantile_cont(stroke::DOUBLE, 0.75) AS p75, max(stroke)::DOUBLE AS max FROM pt
