WITH given AS (SELECT DISTINCT model_run_id, record_id FROM run_records),
held AS (
  SELECT DISTINCT 'predictions' AS store, model_run_id, record_id FROM predictions
  UNION ALL SELECT DISTINCT 'metrics', model_run_id, record_id FROM record_losses
  UNION ALL SELECT DISTINCT 'attributions', model_run_id, record_id FROM attributions
),
wanted AS (
  SELECT s.store, g.model_run_id, g.record_id
  FROM given g CROSS JOIN (VALUES ('predictions'), ('metrics'), ('attributions')) s(store)
),
compared AS (
  SELECT coalesce(w.store, h.store) AS store, coalesce(w.model_run_id, h.model_run_id) AS model_run_id,
         count(w.record_id) AS given_records, count(h.record_id) AS held_records,
         count(*) FILTER (h.record_id IS NULL) AS missing_records,
         count(*) FILTER (w.record_id IS NULL) AS foreign_records
  FROM wanted w FULL JOIN held h USING (store, model_run_id, record_id)
  GROUP BY 1, 2
),
given_lists AS (SELECT model_run_id, list(record_id ORDER BY record_id) AS records FROM given GROUP BY 1),
held_lists AS (SELECT store, model_run_id, list(record_id ORDER BY record_id) AS records FROM held GROUP BY 1, 2),
sources AS (
  SELECT h.store, h.model_run_id, min(g.model_run_id) AS source_run_id
  FROM held_lists h JOIN given_lists g USING (records) GROUP BY 1, 2
)
SELECT c.model_run_id, c.store, c.given_records, c.missing_records, c.foreign_records,
       CASE WHEN c.foreign_records > 0 THEN s.source_run_id END AS source_run_id
FROM compared c
JOIN model_runs r USING (model_run_id)
LEFT JOIN sources s USING (store, model_run_id)
WHERE (c.missing_records > 0 OR c.foreign_records > 0)
  AND NOT (c.store = 'attributions' AND c.held_records = 0
           AND r.model_type NOT IN ('logistic_regression', 'random_forest'))
