WITH card AS (
    SELECT record_id, feature_name, value_text FROM (
        SELECT record_id,
            coalesce(CAST(age AS VARCHAR), '') AS "age", coalesce(sex, '') AS "sex", coalesce(cp, '') AS "cp",
            coalesce(CAST(trestbps AS VARCHAR), '') AS "trestbps", coalesce(CAST(chol AS VARCHAR), '') AS "chol",
            coalesce(CAST(fbs AS VARCHAR), '') AS "fbs", coalesce(restecg, '') AS "restecg",
            coalesce(CAST(thalach AS VARCHAR), '') AS "thalach", coalesce(CAST(exang AS VARCHAR), '') AS "exang",
            coalesce(printf('%.1f', oldpeak), '') AS "oldpeak", coalesce(slope, '') AS "slope",
            coalesce(CAST(ca AS VARCHAR), '') AS "ca", coalesce(thal, '') AS "thal"
        FROM clean)
    UNPIVOT (value_text FOR feature_name IN (age, sex, cp, trestbps, chol, fbs, restecg, thalach, exang, oldpeak,
                                             slope, ca, thal))
)
SELECT a.model_run_id, a.record_id, a.feature_name, coalesce(a.feature_value, c.value_text) AS feature_value,
       a.shap_value
FROM dattr a LEFT JOIN card c USING (record_id, feature_name)
