WITH gi AS (
    SELECT model_run_id, feature_name, mean_abs_shap,
           CAST(row_number() OVER (PARTITION BY model_run_id ORDER BY mean_abs_shap DESC, feature_name) AS INTEGER) AS rank_position
    FROM (SELECT model_run_id, feature_name, round(avg(abs(shap_value)), 6) AS mean_abs_shap FROM dattr
          GROUP BY model_run_id, feature_name)
)
SELECT l.model_type, gi.model_run_id, gi.feature_name, gi.mean_abs_shap, gi.rank_position
FROM gi JOIN latest l USING (model_run_id)
