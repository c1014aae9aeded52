-- Text levels replaced by their fixed ordinal codes.
WITH pt AS (
  SELECT id, any_value(gender) AS gender, any_value(age) AS age, any_value(hypertension) AS hypertension,
    any_value(heart_disease) AS heart_disease, any_value(ever_married) AS ever_married,
    any_value(work_type) AS work_type, any_value(Residence_type) AS Residence_type,
    any_value(avg_glucose_level) AS avg_glucose_level,
    CASE WHEN regexp_matches(trim(any_value(bmi), ' '||chr(9)||chr(10)||chr(13)), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
         THEN CAST(trim(any_value(bmi), ' '||chr(9)||chr(10)||chr(13)) AS DOUBLE) END AS bmi,
    any_value(smoking_status) AS smoking_status, any_value(stroke) AS stroke
  FROM patients GROUP BY id
), cm AS (
  SELECT pt.id, g.code AS gender, pt.age, pt.hypertension, pt.heart_disease, em.code AS ever_married,
    wt.code AS work_type, rt.code AS Residence_type, pt.avg_glucose_level, pt.bmi,
    ss.code AS smoking_status, pt.stroke
  FROM pt pt
  LEFT JOIN category_codes g ON g.column_name = 'gender' AND g.level = pt.gender
  LEFT JOIN category_codes em ON em.column_name = 'ever_married' AND em.level = pt.ever_married
  LEFT JOIN category_codes wt ON wt.column_name = 'work_type' AND wt.level = pt.work_type
  LEFT JOIN category_codes rt ON rt.column_name = 'Residence_type' AND rt.level = pt.Residence_type
  LEFT JOIN category_codes ss ON ss.column_name = 'smoking_status' AND ss.level = pt.smoking_status
)
SELECT id, gender::INTEGER AS gender, age, hypertension, heart_disease, ever_married::INTEGER AS ever_married,
       work_type::INTEGER AS work_type, Residence_type::INTEGER AS Residence_type, avg_glucose_level, bmi,
       smoking_status::INTEGER AS smoking_status, stroke FROM cm
