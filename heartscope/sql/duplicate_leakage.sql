WITH contents AS (SELECT record_id, dense_rank() OVER (ORDER BY age, sex, cp, trestbps, chol, fbs, restecg, thalach, exang, oldpeak, slope, ca, thal, num) AS content FROM current),
pairs AS (
  SELECT DISTINCT a.model_run_id, a.record_id
  FROM dpred a JOIN contents ca USING (record_id) JOIN contents cb ON cb.content = ca.content AND cb.record_id <> ca.record_id
  JOIN dpred b ON b.model_run_id = a.model_run_id AND b.record_id = cb.record_id AND b.fold <> a.fold
),
judged AS (SELECT d.*, p.record_id IS NOT NULL AS leaked FROM dpred d LEFT JOIN pairs p USING (model_run_id, record_id)),
whole AS (
  SELECT model_run_id, avg((p - y) * (p - y)) AS brier,
         CASE WHEN sum(y) > 0 AND sum(1 - y) > 0 THEN
           (sum(CASE WHEN y = 1 THEN place END) - sum(y) * (sum(y) + 1) / 2.0) / (CAST(sum(y) AS DOUBLE) * sum(1 - y)) END AS auc
  FROM (SELECT model_run_id, p, y, rank() OVER w + (count(*) OVER (PARTITION BY model_run_id, p) - 1) / 2.0 AS place
        FROM (SELECT model_run_id, predicted_probability AS p, true_label AS y FROM judged)
        WINDOW w AS (PARTITION BY model_run_id ORDER BY p))
  GROUP BY model_run_id
),
rest AS (
  SELECT model_run_id, avg((p - y) * (p - y)) AS brier,
         CASE WHEN sum(y) > 0 AND sum(1 - y) > 0 THEN
           (sum(CASE WHEN y = 1 THEN place END) - sum(y) * (sum(y) + 1) / 2.0) / (CAST(sum(y) AS DOUBLE) * sum(1 - y)) END AS auc
  FROM (SELECT model_run_id, p, y, rank() OVER w + (count(*) OVER (PARTITION BY model_run_id, p) - 1) / 2.0 AS place
        FROM (SELECT model_run_id, predicted_probability AS p, true_label AS y FROM judged WHERE NOT leaked)
        WINDOW w AS (PARTITION BY model_run_id ORDER BY p))
  GROUP BY model_run_id
)
SELECT j.model_run_id, count(*) AS records, count(*) FILTER (j.leaked) AS leaked_records, any_value(w.auc) AS roc_auc,
       any_value(r.auc) AS roc_auc_clean, any_value(w.brier) AS brier_score, any_value(r.brier) AS brier_clean
FROM judged j JOIN whole w USING (model_run_id) LEFT JOIN rest r USING (model_run_id) GROUP BY j.model_run_id
