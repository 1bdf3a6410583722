WITH run AS (
    SELECT model_run_id, model_type FROM model_runs WHERE model_run_id IN (SELECT model_run_id FROM attributions)
    ORDER BY run_timestamp DESC, model_run_id DESC LIMIT 1
),
rec AS (SELECT min(record_id) AS record_id FROM attributions WHERE model_run_id = (SELECT model_run_id FROM run)),
a AS (SELECT * FROM dattr WHERE model_run_id = (SELECT model_run_id FROM run) AND record_id = (SELECT record_id FROM rec))
SELECT a.model_run_id, a.record_id, r.model_type, p.predicted_probability,
       CASE WHEN p.predicted_probability >= 0.5 AND p.true_label = 1 THEN 'true_positive'
            WHEN p.predicted_probability >= 0.5 AND p.true_label = 0 THEN 'false_positive'
            WHEN p.predicted_probability < 0.5 AND p.true_label = 0 THEN 'true_negative'
            WHEN p.predicted_probability < 0.5 AND p.true_label = 1 THEN 'false_negative' END AS outcome,
       CAST(row_number() OVER (ORDER BY abs(a.shap_value) DESC, a.feature_name) AS INTEGER) AS position,
       a.feature_name, a.feature_value, a.shap_value,
       CASE WHEN a.shap_value > 0 THEN 'increases risk' WHEN a.shap_value < 0 THEN 'decreases risk' ELSE 'neutral' END AS direction
FROM a JOIN dpred p USING (model_run_id, record_id) JOIN run r USING (model_run_id)
