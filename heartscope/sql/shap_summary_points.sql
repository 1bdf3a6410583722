WITH gi AS (
    SELECT model_run_id, feature_name,
           CAST(row_number() OVER (PARTITION BY model_run_id ORDER BY mean_abs_shap DESC, feature_name) AS INTEGER) AS rank_position
    FROM (SELECT model_run_id, feature_name, round(avg(abs(shap_value)), 6) AS mean_abs_shap FROM dattr
          GROUP BY model_run_id, feature_name)
),
levels AS (
    SELECT model_run_id, feature_name, feature_value,
           CAST(row_number() OVER (PARTITION BY model_run_id, feature_name ORDER BY min(record_id)) - 1 AS DOUBLE) AS code
    FROM dattr
    WHERE feature_name IN ('sex', 'cp', 'restecg', 'slope', 'thal') AND feature_value IS NOT NULL AND feature_value <> ''
    GROUP BY model_run_id, feature_name, feature_value
)
SELECT a.model_run_id, a.record_id, a.feature_name, gi.rank_position, a.shap_value,
       coalesce(CASE WHEN a.feature_name IN ('age', 'trestbps', 'chol', 'thalach', 'oldpeak', 'ca', 'fbs', 'exang')
                     THEN TRY_CAST(trim(a.feature_value) AS DOUBLE) END, l.code) AS feature_numeric
FROM dattr a JOIN gi USING (model_run_id, feature_name)
LEFT JOIN levels l USING (model_run_id, feature_name, feature_value)
