WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY model_run_id, record_id ORDER BY abs(shap_value) DESC, feature_name) AS rn,
           count(*) OVER (PARTITION BY model_run_id, record_id) AS m
    FROM dattr
),
s AS (
    SELECT model_run_id, record_id,
           CAST(CASE WHEN m > 10 AND rn >= 10 THEN 10 ELSE rn END AS INTEGER) AS step,
           CASE WHEN m > 10 AND rn >= 10 THEN 'other features' ELSE feature_name END AS label,
           sum(shap_value) AS shap_value
    FROM r GROUP BY ALL
)
SELECT model_run_id, record_id, step, label, shap_value,
       sum(shap_value) OVER (PARTITION BY model_run_id, record_id ORDER BY step) AS cumulative
FROM s
