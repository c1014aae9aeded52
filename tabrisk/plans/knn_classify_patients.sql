-- Brute-force k = 5, p = 2 neighbour vote over complete, coded, min-max scaled patients.
WITH pt AS (
  SELECT id, any_value(gender) AS gender, any_value(age) AS age, any_value(hypertension) AS hypertension,
    any_value(heart_disease) AS heart_disease, any_value(ever_married) AS ever_married,
    any_value(work_type) AS work_type, any_value(Residence_type) AS Residence_type,
    any_value(avg_glucose_level) AS avg_glucose_level,
    CASE WHEN regexp_matches(trim(any_value(bmi), ' '||chr(9)||chr(10)||chr(13)), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
         THEN CAST(trim(any_value(bmi), ' '||chr(9)||chr(10)||chr(13)) AS DOUBLE) END AS bmi,
    any_value(smoking_status) AS smoking_status, any_value(stroke) AS stroke
  FROM patients GROUP BY id
), cp AS (
  SELECT * FROM pt WHERE gender IS NOT NULL AND age IS NOT NULL AND hypertension IS NOT NULL
    AND heart_disease IS NOT NULL AND ever_married IS NOT NULL AND work_type IS NOT NULL
    AND Residence_type IS NOT NULL AND avg_glucose_level IS NOT NULL AND bmi IS NOT NULL
    AND smoking_status IS NOT NULL AND stroke IS NOT NULL
), cm AS (
  SELECT cp.id, g.code AS gender, cp.age, cp.hypertension, cp.heart_disease, em.code AS ever_married,
    wt.code AS work_type, rt.code AS Residence_type, cp.avg_glucose_level, cp.bmi, ss.code AS smoking_status, cp.stroke
  FROM cp
  LEFT JOIN category_codes g ON g.column_name = 'gender' AND g.level = cp.gender
  LEFT JOIN category_codes em ON em.column_name = 'ever_married' AND em.level = cp.ever_married
  LEFT JOIN category_codes wt ON wt.column_name = 'work_type' AND wt.level = cp.work_type
  LEFT JOIN category_codes rt ON rt.column_name = 'Residence_type' AND rt.level = cp.Residence_type
  LEFT JOIN category_codes ss ON ss.column_name = 'smoking_status' AND ss.level = cp.smoking_status
), st AS (
  SELECT min(gender)::DOUBLE lg, max(gender)::DOUBLE hg, min(age) la, max(age) ha, min(hypertension)::DOUBLE lh, max(hypertension)::DOUBLE hh,
    min(heart_disease)::DOUBLE ld, max(heart_disease)::DOUBLE hd, min(ever_married)::DOUBLE le, max(ever_married)::DOUBLE he,
    min(work_type)::DOUBLE lw, max(work_type)::DOUBLE hw, min(Residence_type)::DOUBLE lr, max(Residence_type)::DOUBLE hr,
    min(avg_glucose_level) lv, max(avg_glucose_level) hv, min(bmi) lb, max(bmi) hb, min(smoking_status)::DOUBLE ls, max(smoking_status)::DOUBLE hs
  FROM cm
), sc AS (
  SELECT id, stroke,
    CASE WHEN hg = lg THEN 0.0 ELSE (gender - lg) / (hg - lg) END AS x1,
    CASE WHEN ha = la THEN 0.0 ELSE (age - la) / (ha - la) END AS x2,
    CASE WHEN hh = lh THEN 0.0 ELSE (hypertension - lh) / (hh - lh) END AS x3,
    CASE WHEN hd = ld THEN 0.0 ELSE (heart_disease - ld) / (hd - ld) END AS x4,
    CASE WHEN he = le THEN 0.0 ELSE (ever_married - le) / (he - le) END AS x5,
    CASE WHEN hw = lw THEN 0.0 ELSE (work_type - lw) / (hw - lw) END AS x6,
    CASE WHEN hr = lr THEN 0.0 ELSE (Residence_type - lr) / (hr - lr) END AS x7,
    CASE WHEN hv = lv THEN 0.0 ELSE (avg_glucose_level - lv) / (hv - lv) END AS x8,
    CASE WHEN hb = lb THEN 0.0 ELSE (bmi - lb) / (hb - lb) END AS x9,
    CASE WHEN hs = ls THEN 0.0 ELSE (smoking_status - ls) / (hs - ls) END AS x10
  FROM cm, st
  WHERE gender IS NOT NULL AND ever_married IS NOT NULL AND work_type IS NOT NULL AND Residence_type IS NOT NULL AND smoking_status IS NOT NULL
), pairs AS (
  SELECT a.id AS q, b.stroke AS s,
    row_number() OVER (PARTITION BY a.id ORDER BY round((a.x1-b.x1)^2 + (a.x2-b.x2)^2 + (a.x3-b.x3)^2 + (a.x4-b.x4)^2 + (a.x5-b.x5)^2
      + (a.x6-b.x6)^2 + (a.x7-b.x7)^2 + (a.x8-b.x8)^2 + (a.x9-b.x9)^2 + (a.x10-b.x10)^2, 9), b.id) AS r
  FROM sc a JOIN sc b ON a.id <> b.id
), v AS (SELECT q, count_if(s = 1)::INTEGER AS positive_votes FROM pairs WHERE r <= 5 GROUP BY q)
SELECT sc.id, sc.stroke, coalesce(v.positive_votes, 0)::INTEGER AS positive_votes,
       (coalesce(v.positive_votes, 0) > 2.5)::INTEGER AS prediction
FROM sc LEFT JOIN v ON v.q = sc.id
