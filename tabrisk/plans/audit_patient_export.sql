-- Rows of the raw export failing each field rule.
WITH d AS (SELECT id, count(*) AS copies FROM patients GROUP BY id), x AS (
  SELECT *, trim(bmi, ' '||chr(9)||chr(10)||chr(13)) AS tb,
         regexp_matches(trim(bmi, ' '||chr(9)||chr(10)||chr(13)), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') AS dec
  FROM patients
)
SELECT 'repeated_row' AS "check", (SELECT sum(copies - 1) FROM d)::BIGINT AS rows
UNION ALL SELECT 'bmi_na', count_if(tb = 'N/A')::BIGINT FROM x
UNION ALL SELECT 'bmi_empty', count_if(bmi IS NOT NULL AND tb = '')::BIGINT FROM x
UNION ALL SELECT 'bmi_null', count_if(bmi IS NULL)::BIGINT FROM x
UNION ALL SELECT 'bmi_padded', count_if(bmi IS NOT NULL AND tb <> bmi AND dec)::BIGINT FROM x
UNION ALL SELECT 'bmi_unreadable', count_if(bmi IS NOT NULL AND tb <> '' AND tb <> 'N/A' AND NOT dec)::BIGINT FROM x
UNION ALL SELECT 'bmi_negative', count_if(dec AND TRY_CAST(tb AS DOUBLE) < 0)::BIGINT FROM x
UNION ALL SELECT 'unknown_level', count_if((gender IS NOT NULL AND gender NOT IN (SELECT level FROM category_codes WHERE column_name = 'gender')) OR (ever_married IS NOT NULL AND ever_married NOT IN (SELECT level FROM category_codes WHERE column_name = 'ever_married')) OR (work_type IS NOT NULL AND work_type NOT IN (SELECT level FROM category_codes WHERE column_name = 'work_type')) OR (Residence_type IS NOT NULL AND Residence_type NOT IN (SELECT level FROM category_codes WHERE column_name = 'Residence_type')) OR (smoking_status IS NOT NULL AND smoking_status NOT IN (SELECT level FROM category_codes WHERE column_name = 'smoking_status')))::BIGINT FROM x
UNION ALL SELECT 'age_out_of_range', count_if(age < 0 OR age > 120)::BIGINT FROM x
UNION ALL SELECT 'glucose_negative', count_if(avg_glucose_level < 0)::BIGINT FROM x
UNION ALL SELECT 'flag_not_binary', count_if(hypertension NOT IN (0, 1) OR heart_disease NOT IN (0, 1) OR stroke NOT IN (0, 1))::BIGINT FROM x
