WITH judged AS (SELECT d.*, c.target_binary AS label FROM dpred d LEFT JOIN clean c USING (record_id)),
stored AS (
  SELECT model_run_id, avg((p - y) * (p - y)) AS brier,
         CASE WHEN sum(y) > 0 AND sum(1 - y) > 0 THEN
           (sum(CASE WHEN y = 1 THEN place END) - sum(y) * (sum(y) + 1) / 2.0) / (CAST(sum(y) AS DOUBLE) * sum(1 - y)) END AS auc
  FROM (SELECT model_run_id, p, y, rank() OVER w + (count(*) OVER (PARTITION BY model_run_id, p) - 1) / 2.0 AS place
        FROM (SELECT model_run_id, predicted_probability AS p, true_label AS y FROM judged WHERE label IS NOT NULL)
        WINDOW w AS (PARTITION BY model_run_id ORDER BY p))
  GROUP BY model_run_id
),
restated AS (
  SELECT model_run_id, avg((p - y) * (p - y)) AS brier,
         CASE WHEN sum(y) > 0 AND sum(1 - y) > 0 THEN
           (sum(CASE WHEN y = 1 THEN place END) - sum(y) * (sum(y) + 1) / 2.0) / (CAST(sum(y) AS DOUBLE) * sum(1 - y)) END AS auc
  FROM (SELECT model_run_id, p, y, rank() OVER w + (count(*) OVER (PARTITION BY model_run_id, p) - 1) / 2.0 AS place
        FROM (SELECT model_run_id, predicted_probability AS p, label AS y FROM judged WHERE label IS NOT NULL)
        WINDOW w AS (PARTITION BY model_run_id ORDER BY p))
  GROUP BY model_run_id
)
SELECT j.model_run_id, count(*) AS records, count(*) FILTER (j.label IS NULL) AS unlabelled_records,
       count(*) FILTER (j.label <> j.true_label) AS changed_labels, any_value(s.auc) AS roc_auc_stored,
       any_value(r.auc) AS roc_auc_restated, any_value(s.brier) AS brier_stored, any_value(r.brier) AS brier_restated
FROM judged j LEFT JOIN stored s USING (model_run_id) LEFT JOIN restated r USING (model_run_id) GROUP BY j.model_run_id
