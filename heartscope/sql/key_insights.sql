WITH lp AS (SELECT p.* FROM dpred p JOIN latest USING (model_run_id)),
counts AS (
    SELECT model_run_id, predicted_probability AS p, sum(CASE WHEN true_label = 1 THEN 1 ELSE 0 END) AS pos,
           sum(CASE WHEN true_label = 1 THEN 0 ELSE 1 END) AS neg
    FROM lp GROUP BY model_run_id, predicted_probability
),
cum AS (
    SELECT *, sum(pos) OVER w AS tp, sum(pos) OVER (PARTITION BY model_run_id) AS tot_pos,
           sum(neg) OVER (PARTITION BY model_run_id) AS tot_neg
    FROM counts WINDOW w AS (PARTITION BY model_run_id ORDER BY p DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
m AS (
    SELECT model_run_id,
        CASE WHEN max(tot_pos) > 0 AND max(tot_neg) > 0
             THEN sum(neg * ((tp - pos) + pos / 2.0)) / (CAST(max(tot_pos) AS DOUBLE) * max(tot_neg)) END AS roc_auc,
        sum(pos * (p - 1) * (p - 1) + neg * p * p) / sum(pos + neg) AS brier_score,
        coalesce(CAST(sum(CASE WHEN p >= 0.5 THEN pos ELSE 0 END) AS DOUBLE) / nullif(max(tot_pos), 0), 0) AS recall
    FROM cum GROUP BY model_run_id
),
best AS (
    SELECT l.model_type, m.roc_auc, m.brier_score, m.recall FROM m JOIN latest l USING (model_run_id)
    WHERE l.model_type <> 'dummy' AND m.roc_auc IS NOT NULL ORDER BY m.roc_auc DESC, l.model_type LIMIT 1
),
lr AS (
    SELECT model_run_id FROM model_runs
    WHERE model_type = 'logistic_regression' AND model_run_id IN (SELECT model_run_id FROM attributions)
    ORDER BY run_timestamp DESC, model_run_id DESC LIMIT 1
),
top AS (
    SELECT list(feature_name ORDER BY rk) AS top_linear_features FROM (
        SELECT feature_name, row_number() OVER (ORDER BY mean_abs_shap DESC, feature_name) AS rk
        FROM (SELECT feature_name, round(avg(abs(shap_value)), 6) AS mean_abs_shap FROM dattr
              WHERE model_run_id = (SELECT model_run_id FROM lr) GROUP BY feature_name))
    WHERE rk <= 3
),
band AS (
    SELECT age_band FROM banded WHERE age_band IS NOT NULL AND target_binary IS NOT NULL
    GROUP BY age_band ORDER BY avg(target_binary) DESC, age_band LIMIT 1
)
SELECT (SELECT model_type FROM best) AS best_model, (SELECT roc_auc FROM best) AS best_auc,
       (SELECT brier_score FROM best) AS best_brier, (SELECT recall FROM best) AS best_recall,
       coalesce((SELECT top_linear_features FROM top), []) AS top_linear_features,
       coalesce((SELECT avg(target_binary) FROM clean WHERE sex = 'male'), 0) AS prevalence_male,
       coalesce((SELECT avg(target_binary) FROM clean WHERE sex = 'female'), 0) AS prevalence_female,
       (SELECT age_band FROM band) AS riskiest_band,
       (SELECT count(*) FROM clean WHERE ca_was_imputed = 1 OR thal_was_imputed = 1) AS records_imputed
