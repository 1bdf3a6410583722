WITH newest AS (
    SELECT model_run_id, model_type FROM model_runs ORDER BY run_timestamp DESC, model_run_id DESC LIMIT 1
),
gi AS (
    SELECT model_run_id, feature_name, mean_abs_shap,
           CAST(row_number() OVER (PARTITION BY model_run_id ORDER BY mean_abs_shap DESC, feature_name) AS INTEGER) AS rank_position
    FROM (SELECT model_run_id, feature_name, round(avg(abs(shap_value)), 6) AS mean_abs_shap FROM dattr
          GROUP BY model_run_id, feature_name)
)
SELECT gi.model_run_id, n.model_type, gi.feature_name, gi.mean_abs_shap, gi.rank_position
FROM gi JOIN newest n USING (model_run_id)
