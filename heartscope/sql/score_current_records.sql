WITH r AS (
    SELECT model_type, model_run_id FROM model_runs
    WHERE model_run_id IN (SELECT model_run_id FROM model_slots WHERE coefficient IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY model_type ORDER BY run_timestamp DESC, model_run_id DESC) = 1
),
texts AS (
    SELECT record_id, CAST(age AS VARCHAR) AS age, sex, cp, CAST(trestbps AS VARCHAR) AS trestbps, CAST(chol AS VARCHAR) AS chol,
           CAST(fbs AS VARCHAR) AS fbs, restecg, CAST(thalach AS VARCHAR) AS thalach, CAST(exang AS VARCHAR) AS exang,
           CAST(oldpeak AS VARCHAR) AS oldpeak, slope, CAST(ca AS VARCHAR) AS ca, thal
    FROM clean
),
fields AS (
    SELECT record_id, feature_name, v FROM texts
    UNPIVOT (v FOR feature_name IN (age, sex, cp, trestbps, chol, fbs, restecg, thalach, exang, oldpeak, slope, ca, thal))
),
scored AS (
    SELECT r.model_type, r.model_run_id, c.record_id,
           sum(coalesce(s.coefficient, 0)
               * (coalesce(CASE WHEN s.level IS NULL THEN TRY_CAST(f.v AS DOUBLE) ELSE CAST(f.v = s.level AS DOUBLE) END,
                           s.fill_value) - s.center) / CASE WHEN s.scale = 0 THEN 1 ELSE s.scale END) AS score
    FROM r JOIN model_slots s USING (model_run_id) CROSS JOIN clean c
    LEFT JOIN fields f ON f.record_id = c.record_id AND f.feature_name = s.feature_name
    GROUP BY ALL
)
SELECT model_type, model_run_id, record_id, round(1 / (1 + exp(-score)), 6) AS predicted_probability,
       CAST(round(1 / (1 + exp(-score)), 6) >= 0.5 AS INTEGER) AS predicted_class
FROM scored
