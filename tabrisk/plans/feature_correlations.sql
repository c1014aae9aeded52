-- Pearson correlation of each numeric pair over rows where both are present.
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
SELECT 'age' AS col_a, 'hypertension' AS col_b, count_if(age IS NOT NULL AND hypertension IS NOT NULL)::BIGINT AS rows,
  CASE WHEN count_if(age IS NOT NULL AND hypertension IS NOT NULL) >= 2 AND NOT isnan(corr(age::DOUBLE, hypertension::DOUBLE))
       THEN corr(age::DOUBLE, hypertension::DOUBLE) END AS correlation FROM pt
UNION ALL SELECT 'age' AS col_a, 'heart_disease' AS col_b, count_if(age IS NOT NULL AND heart_disease IS NOT NULL)::BIGINT AS rows,
  CASE WHEN count_if(age IS NOT NULL AND heart_disease IS NOT NULL) >= 2 AND NOT isnan(corr(age::DOUBLE, heart_disease::DOUBLE))
       THEN corr(age::DOUBLE, heart_disease::DOUBLE) END AS correlation FROM pt
UNION ALL SELECT 'age' AS col_a, 'avg_glucose_level' AS col_b, count_if(age IS NOT NULL AND avg_glucose_level IS NOT NULL)::BIGINT AS rows,
  CASE WHEN count_if(age IS NOT NULL AND avg_glucose_level IS NOT NULL) >= 2 AND NOT isnan(corr(age::DOUBLE, avg_glucose_level::DOUBLE))
       THEN corr(age::DOUBLE, avg_glucose_level::DOUBLE) END AS correlation FROM pt
UNION ALL SELECT 'age' AS col_a, 'bmi' AS col_b, count_if(age IS NOT NULL AND bmi IS NOT NULL)::BIGINT AS rows,
  CASE WHEN count_if(age IS NOT NULL AND bmi IS NOT NULL) >= 2 AND NOT isnan(corr(age::DOUBLE, bmi::DOUBLE))
       THEN corr(age::DOUBLE, bmi::DOUBLE) END AS correlation FROM pt
UNION ALL SELECT 'age' AS col_a, 'stroke' AS col_b, count_if(age IS NOT NULL AND stroke IS NOT NULL)::BIGINT AS rows,
  CASE WHEN count_if(age IS NOT NULL AND stroke IS NOT NULL) >= 2 AND NOT isnan(corr(age::DOUBLE, stroke::DOUBLE))
       THEN corr(age::DOUBLE, stroke::DOUBLE) END AS correlation FROM pt
UNION ALL SELECT 'hypertension' AS col_a, 'heart_disease' AS col_b, count_if(hypertension IS NOT NULL AND heart_disease IS NOT NULL)::BIGINT AS rows,
  CASE WHEN count_if(hypertension IS NOT NULL AND heart_disease IS NOT NULL) >= 2 AND NOT isnan(corr(hypertension::DOUBLE, heart_disease::DOUBLE))
       THEN corr(hypertension::DOUBLE, heart_disease::DOUBLE) END AS correlation FROM pt
UNION ALL SELECT 'hypertension' AS col_a, 'avg_glucose_level' AS col_b, count_if(hypertension IS NOT NULL AND avg_glucose_level IS NOT NULL)::BIGINT AS rows,
  CASE WHEN count_if(hypertension IS NOT NULL AND avg_glucose_level IS NOT NULL) >= 2 AND NOT isnan(corr(hypertension::DOUBLE, avg_glucose_level::DOUBLE))
       THEN corr(hypertension::DOUBLE, avg_glucose_level::DOUBLE) END AS correlation FROM pt
UNION ALL SELECT 'hypertension' AS col_a, 'bmi' AS col_b, count_if(hypertension IS NOT NULL AND bmi IS NOT NULL)::BIGINT AS rows,
  CASE WHEN count_if(hypertension IS NOT NULL AND bmi IS NOT NULL) >= 2 AND NOT isnan(corr(hypertension::DOUBLE, bmi::DOUBLE))
       THEN corr(hypertension::DOUBLE, bmi::DOUBLE) END AS correlation FROM pt
UNION ALL SELECT 'hypertension' AS col_a, 'stroke' AS col_b, count_if(hypertension IS NOT NULL AND stroke IS NOT NULL)::BIGINT AS rows,
  CASE WHEN count_if(hypertension IS NOT NULL AND stroke IS NOT NULL) >= 2 AND NOT isnan(corr(hypertension::DOUBLE, stroke::DOUBLE))
       THEN corr(hypertension::DOUBLE, stroke::DOUBLE) END AS correlation FROM pt
UNION ALL SELECT 'heart_disease' AS col_a, 'avg_glucose_level' AS col_b, count_if(heart_disease IS NOT NULL AND avg_glucose_level IS NOT NULL)::BIGINT AS rows,
  CASE WHEN count_if(heart_disease IS NOT NULL AND avg_glucose_level IS NOT NULL) >= 2 AND NOT isnan(corr(heart_disease::DOUBLE, avg_glucose_level::DOUBLE))
       THEN corr(heart_disease::DOUBLE, avg_glucose_level::DOUBLE) END AS correlation FROM pt
UNION ALL SELECT 'heart_disease' AS col_a, 'bmi' AS col_b, count_if(heart_disease IS NOT NULL AND bmi IS NOT NULL)::BIGINT AS rows,
  CASE WHEN count_if(heart_disease IS NOT NULL AND bmi IS NOT NULL) >= 2 AND NOT isnan(corr(heart_disease::DOUBLE, bmi::DOUBLE))
       THEN corr(heart_disease::DOUBLE, bmi::DOUBLE) END AS correlation FROM pt
UNION ALL SELECT 'heart_disease' AS col_a, 'stroke' AS col_b, count_if(heart_disease IS NOT NULL AND stroke IS NOT NULL)::BIGINT AS rows,
  CASE WHEN count_if(heart_disease IS NOT NULL AND stroke IS NOT NULL) >= 2 AND NOT isnan(corr(heart_disease::DOUBLE, stroke::DOUBLE))
       THEN corr(heart_disease::DOUBLE, stroke::DOUBLE) END AS correlation FROM pt
UNION ALL SELECT 'avg_glucose_level' AS col_a, 'bmi' AS col_b, count_if(avg_glucose_level IS NOT NULL AND bmi IS NOT NULL)::BIGINT AS rows,
  CASE WHEN count_if(avg_glucose_level IS NOT NULL AND bmi IS NOT NULL) >= 2 AND NOT isnan(corr(avg_glucose_level::DOUBLE, bmi::DOUBLE))
       THEN corr(avg_glucose_level::DOUBLE, bmi::DOUBLE) END AS correlation FROM pt
UNION ALL SELECT 'avg_glucose_level' AS col_a, 'stroke' AS col_b, count_if(avg_glucose_level IS NOT NULL AND stroke IS NOT NULL)::BIGINT AS rows,
  CASE WHEN count_if(avg_glucose_level IS NOT NULL AND stroke IS NOT NULL) >= 2 AND NOT isnan(corr(avg_glucose_level::DOUBLE, stroke::DOUBLE))
       THEN corr(avg_glucose_level::DOUBLE, stroke::DOUBLE) END AS correlation FROM pt
UNION ALL SELECT 'bmi' AS col_a, 'stroke' AS col_b, count_if(bmi IS NOT NULL AND stroke IS NOT NULL)::BIGINT AS rows,
  CASE WHEN count_if(bmi IS NOT NULL AND stroke IS NOT NULL) >= 2 AND NOT isnan(corr(bmi::DOUBLE, stroke::DOUBLE))
       THEN corr(bmi::DOUBLE, stroke::DOUBLE) END AS correlation FROM pt
