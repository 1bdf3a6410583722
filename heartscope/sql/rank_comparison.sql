WITH ex AS (
    SELECT model_type, model_run_id FROM (
        SELECT r.model_type, r.model_run_id,
               row_number() OVER (PARTITION BY r.model_type ORDER BY r.run_timestamp DESC, r.model_run_id DESC) AS rn_
        FROM model_runs r WHERE r.model_run_id IN (SELECT model_run_id FROM attributions))
    WHERE rn_ = 1
),
gi AS (
    SELECT model_run_id, feature_name,
           CAST(row_number() OVER (PARTITION BY model_run_id ORDER BY mean_abs_shap DESC, feature_name) AS INTEGER) AS rank_position
    FROM (SELECT model_run_id, feature_name, round(avg(abs(shap_value)), 6) AS mean_abs_shap FROM dattr
          GROUP BY model_run_id, feature_name)
)
SELECT ex.model_type, gi.model_run_id, gi.feature_name, gi.rank_position FROM gi JOIN ex USING (model_run_id)
