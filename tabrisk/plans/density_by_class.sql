-- Scott-bandwidth Gaussian density per column and class on a shared 200-point grid.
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
pc AS (
  SELECT column_name, stroke, count(*) AS nc, stddev_samp(value) AS sc FROM lm GROUP BY ALL
  HAVING count(*) >= 2 AND stddev_samp(value) > 0
), h AS (SELECT *, sc * pow(nc::DOUBLE, -0.2) AS h FROM pc),
col AS (SELECT column_name, count(*) AS n, min(value) AS mn, max(value) AS mx FROM lm GROUP BY ALL),
sp AS (SELECT col.column_name, n, mn - 3 * max(h.h) AS lo, mx + 3 * max(h.h) AS hi FROM col JOIN h USING (column_name)
       GROUP BY col.column_name, n, mn, mx),
grid AS (SELECT h.column_name, h.stroke, h.h, sp.n, j, sp.lo + j * (sp.hi - sp.lo) / 199 AS x
         FROM h JOIN sp USING (column_name), range(0, 200) t(j)),
vals AS (SELECT column_name, stroke, value, count(*) AS m FROM lm GROUP BY ALL)
SELECT g.column_name, g.stroke, g.j::INTEGER AS grid_index, g.x,
       sum(v.m * exp(-0.5 * ((g.x - v.value) / g.h) * ((g.x - v.value) / g.h)) / sqrt(2 * pi()) / (g.n * g.h)) AS density
FROM grid g JOIN vals v USING (column_name, stroke) GROUP BY g.column_name, g.stroke, g.j, g.x
