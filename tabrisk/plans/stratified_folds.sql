-- Ten folds per class in id order; class sizes from positions modulo 10.
WITH pt AS (
  SELECT id, any_value(gender) AS gender, any_value(age) AS age, any_value(hypertension) AS hypertension,
    any_value(heart_disease) AS heart_disease, any_value(ever_married) AS ever_married,
    any_value(work_type) AS work_type, any_value(Residence_type) AS Residence_type,
    any_value(avg_glucose_level) AS avg_glucose_level,
    CASE WHEN regexp_matches(trim(any_value(bmi), ' '||chr(9)||chr(10)||chr(13)), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
         THEN CAST(trim(any_value(bmi), ' '||chr(9)||chr(10)||chr(13)) AS DOUBLE) END AS bmi,
    any_value(smoking_status) AS smoking_status, any_value(stroke) AS stroke
  FROM patients GROUP BY id
), cp AS (SELECT * FROM pt WHERE id IS NOT NULL AND gender IS NOT NULL AND age IS NOT NULL AND hypertension IS NOT NULL AND heart_disease IS NOT NULL AND ever_married IS NOT NULL AND work_type IS NOT NULL AND Residence_type IS NOT NULL AND avg_glucose_level IS NOT NULL AND bmi IS NOT NULL AND smoking_status IS NOT NULL AND stroke IS NOT NULL), o AS (
  SELECT id, stroke, row_number() OVER (ORDER BY stroke, id) - 1 AS pos,
         row_number() OVER (PARTITION BY stroke ORDER BY id) - 1 AS rk FROM cp
), cls AS (SELECT stroke, min(pos) AS s, count(*) AS n FROM o GROUP BY stroke),
sz AS (SELECT stroke, f, floor((s + n - 1 - f) / 10.0) - floor((s - 1 - f) / 10.0) AS size FROM cls, range(0, 10) t(f)),
ends AS (SELECT stroke, f, sum(size) OVER (PARTITION BY stroke ORDER BY f) AS e FROM sz)
SELECT o.id, o.stroke, (SELECT count(*) FROM ends WHERE ends.stroke = o.stroke AND ends.e <= o.rk)::INTEGER AS fold FROM o
