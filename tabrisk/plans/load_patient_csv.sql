-- Every exported row, repeats included, with bmi read as a decimal.
SELECT id, gender, age, hypertension, heart_disease, ever_married, work_type, Residence_type, avg_glucose_level,
       CASE WHEN regexp_matches(trim(bmi, ' '||chr(9)||chr(10)||chr(13)), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN CAST(trim(bmi, ' '||chr(9)||chr(10)||chr(13)) AS DOUBLE) END AS bmi, smoking_status, stroke FROM patients
