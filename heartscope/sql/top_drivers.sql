SELECT model_run_id, record_id, direction, CAST(position AS INTEGER) AS position, feature_name, shap_value FROM (
    SELECT model_run_id, record_id, 'up' AS direction, feature_name, shap_value,
           row_number() OVER (PARTITION BY model_run_id, record_id ORDER BY shap_value DESC, feature_name) AS position
    FROM dattr WHERE shap_value > 0
    UNION ALL
    SELECT model_run_id, record_id, 'down', feature_name, shap_value,
           row_number() OVER (PARTITION BY model_run_id, record_id ORDER BY shap_value, feature_name)
    FROM dattr WHERE shap_value < 0)
WHERE position <= 3
