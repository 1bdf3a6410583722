SELECT l.model_type, a.model_run_id, a.record_id, a.feature_name, a.feature_value, a.shap_value,
       CASE WHEN a.shap_value > 0 THEN 'increases risk' WHEN a.shap_value < 0 THEN 'decreases risk' ELSE 'neutral' END AS direction,
       p.predicted_probability, p.true_label
FROM dattr a JOIN latest l USING (model_run_id) JOIN dpred p USING (model_run_id, record_id)
