-- Class counts, minority label and whole-number ratio.
WITH pt AS (
  SELECT id, any_value(gender) AS gender, any_value(age) AS age, any_value(hypertension) AS hypertension,
    any_value(heart_disease) AS heart_disease, any_value(ever_married) AS ever_married,
    any_value(work_type) AS work_type, any_value(Residence_type) AS Residence_type,
    any_value(avg_glucose_level) AS avg_glucose_level,
    CASE WHEN regexp_matches(trim(any_value(bmi), ' '||chr(9)||chr(10)||chr(13)), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
         THEN CAST(trim(any_value(bmi), ' '||chr(9)||chr(10)||chr(13)) AS DOUBLE) END AS bmi,
    any_value(smoking_status) AS smoking_status, any_value(stroke) AS stroke
  FROM patients GROUP BY id
), c AS (SELECT count_if(stroke = 0) AS n, count_if(stroke = 1) AS p FROM pt)
SELECT n::BIGINT AS negatives, p::BIGINT AS positives, CASE WHEN p <= n THEN 1 ELSE 0 END::INTEGER AS minority_label,
       (CASE WHEN p <= n THEN n // p ELSE p // n END)::BIGINT AS ratio FROM c
