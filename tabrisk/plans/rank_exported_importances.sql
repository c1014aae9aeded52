-- Each run's importances ranked by value, ties by feature name.
WITH ri AS (
  SELECT run_id, feature, importance,
    row_number() OVER (PARTITION BY run_id ORDER BY importance DESC, feature)::INTEGER AS rank,
    CASE WHEN sum(importance) OVER (PARTITION BY run_id) <> 0
         THEN importance / sum(importance) OVER (PARTITION BY run_id) END AS share
  FROM (SELECT DISTINCT run_id, feature, importance FROM importance_exports)
)
SELECT * FROM ri
