-- Mean importance and rank per algorithm and feature.
WITH ri AS (
  SELECT run_id, feature, importance,
    row_number() OVER (PARTITION BY run_id ORDER BY importance DESC, feature)::INTEGER AS rank,
    CASE WHEN sum(importance) OVER (PARTITION BY run_id) <> 0
         THEN importance / sum(importance) OVER (PARTITION BY run_id) END AS share
  FROM (SELECT DISTINCT run_id, feature, importance FROM importance_exports)
)
SELECT m.algorithm, ri.feature, count(*)::BIGINT AS runs, avg(importance) AS mean_importance,
       avg(rank) AS mean_rank, count_if(rank = 1)::BIGINT AS top_runs
FROM ri JOIN model_runs m USING (run_id) GROUP BY ALL
