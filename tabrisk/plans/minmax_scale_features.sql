-- Ten coded predictors of complete patients min-max scaled, 0 when constant.
WITH pt AS (
  SELECT id, any_value(gender) AS gender, any_value(age) AS age, any_value(hypertension) AS hypertension,
    any_value(heart_disease) AS heart_disease, any_value(ever_married) AS ever_married,
    any_value(work_type) AS work_type, any_value(Residence_type) AS Residence_type,
    any_value(avg_glucose_level) AS avg_glucose_level,
    CASE WHEN regexp_matches(trim(any_value(bmi), ' '||chr(9)||chr(10)||chr(13)), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
         THEN CAST(trim(any_value(bmi), ' '||chr(9)||chr(10)||chr(13)) AS DOUBLE) END AS bmi,
    any_value(smoking_status) AS smoking_status, any_value(stroke) AS stroke
  FROM patients GROUP BY id
), cp AS (SELECT * FROM pt WHERE id IS NOT NULL AND gender IS NOT NULL AND age IS NOT NULL AND hypertension IS NOT NULL AND heart_disease IS NOT NULL AND ever_married IS NOT NULL AND work_type IS NOT NULL AND Residence_type IS NOT NULL AND avg_glucose_level IS NOT NULL AND bmi IS NOT NULL AND smoking_status IS NOT NULL AND stroke IS NOT NULL), cm AS (
  SELECT pt.id, g.code AS gender, pt.age, pt.hypertension, pt.heart_disease, em.code AS ever_married,
    wt.code AS work_type, rt.code AS Residence_type, pt.avg_glucose_level, pt.bmi,
    ss.code AS smoking_status, pt.stroke
  FROM cp pt
  LEFT JOIN category_codes g ON g.column_name = 'gender' AND g.level = pt.gender
  LEFT JOIN category_codes em ON em.column_name = 'ever_married' AND em.level = pt.ever_married
  LEFT JOIN category_codes wt ON wt.column_name = 'work_type' AND wt.level = pt.work_type
  LEFT JOIN category_codes rt ON rt.column_name = 'Residence_type' AND rt.level = pt.Residence_type
  LEFT JOIN category_codes ss ON ss.column_name = 'smoking_status' AND ss.level = pt.smoking_status
), st AS (
  SELECT min(gender)::DOUBLE AS lo_gender, max(gender)::DOUBLE AS hi_gender, min(age)::DOUBLE AS lo_age, max(age)::DOUBLE AS hi_age, min(hypertension)::DOUBLE AS lo_hypertension, max(hypertension)::DOUBLE AS hi_hypertension, min(heart_disease)::DOUBLE AS lo_heart_disease, max(heart_disease)::DOUBLE AS hi_heart_disease, min(ever_married)::DOUBLE AS lo_ever_married, max(ever_married)::DOUBLE AS hi_ever_married, min(work_type)::DOUBLE AS lo_work_type, max(work_type)::DOUBLE AS hi_work_type, min(Residence_type)::DOUBLE AS lo_Residence_type, max(Residence_type)::DOUBLE AS hi_Residence_type, min(avg_glucose_level)::DOUBLE AS lo_avg_glucose_level, max(avg_glucose_level)::DOUBLE AS hi_avg_glucose_level, min(bmi)::DOUBLE AS lo_bmi, max(bmi)::DOUBLE AS hi_bmi, min(smoking_status)::DOUBLE AS lo_smoking_status, max(smoking_status)::DOUBLE AS hi_smoking_status FROM cm
)
SELECT id, CASE WHEN gender IS NULL THEN NULL WHEN hi_gender = lo_gender THEN 0.0 ELSE (gender - lo_gender) / (hi_gender - lo_gender) END AS gender, CASE WHEN age IS NULL THEN NULL WHEN hi_age = lo_age THEN 0.0 ELSE (age - lo_age) / (hi_age - lo_age) END AS age, CASE WHEN hypertension IS NULL THEN NULL WHEN hi_hypertension = lo_hypertension THEN 0.0 ELSE (hypertension - lo_hypertension) / (hi_hypertension - lo_hypertension) END AS hypertension, CASE WHEN heart_disease IS NULL THEN NULL WHEN hi_heart_disease = lo_heart_disease THEN 0.0 ELSE (heart_disease - lo_heart_disease) / (hi_heart_disease - lo_heart_disease) END AS heart_disease, CASE WHEN ever_married IS NULL THEN NULL WHEN hi_ever_married = lo_ever_married THEN 0.0 ELSE (ever_married - lo_ever_married) / (hi_ever_married - lo_ever_married) END AS ever_married, CASE WHEN work_type IS NULL THEN NULL WHEN hi_work_type = lo_work_type THEN 0.0 ELSE (work_type - lo_work_type) / (hi_work_type - lo_work_type) END AS work_type, CASE WHEN Residence_type IS NULL THEN NULL WHEN hi_Residence_type = lo_Residence_type THEN 0.0 ELSE (Residence_type - lo_Residence_type) / (hi_Residence_type - lo_Residence_type) END AS Residence_type, CASE WHEN avg_glucose_level IS NULL THEN NULL WHEN hi_avg_glucose_level = lo_avg_glucose_level THEN 0.0 ELSE (avg_glucose_level - lo_avg_glucose_level) / (hi_avg_glucose_level - lo_avg_glucose_level) END AS avg_glucose_level, CASE WHEN bmi IS NULL THEN NULL WHEN hi_bmi = lo_bmi THEN 0.0 ELSE (bmi - lo_bmi) / (hi_bmi - lo_bmi) END AS bmi, CASE WHEN smoking_status IS NULL THEN NULL WHEN hi_smoking_status = lo_smoking_status THEN 0.0 ELSE (smoking_status - lo_smoking_status) / (hi_smoking_status - lo_smoking_status) END AS smoking_status, stroke
FROM cm, st
