WITH lp AS (SELECT p.* FROM dpred p JOIN latest USING (model_run_id)),
counts AS (
    SELECT model_run_id, predicted_probability AS p, sum(CASE WHEN true_label = 1 THEN 1 ELSE 0 END) AS pos,
           sum(CASE WHEN true_label = 1 THEN 0 ELSE 1 END) AS neg
    FROM lp GROUP BY model_run_id, predicted_probability
),
cum AS (
    SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
           sum(pos) OVER (PARTITION BY model_run_id) AS tot_pos, sum(neg) OVER (PARTITION BY model_run_id) AS tot_neg
    FROM counts WINDOW w AS (PARTITION BY model_run_id ORDER BY p DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
m AS (
    SELECT model_run_id,
        CAST(sum(CASE WHEN p >= 0.5 THEN pos ELSE 0 END) AS DOUBLE) AS tp5,
        CAST(sum(CASE WHEN p >= 0.5 THEN neg ELSE 0 END) AS DOUBLE) AS fp5,
        CAST(sum(CASE WHEN p < 0.5 THEN pos ELSE 0 END) AS DOUBLE) AS fn5,
        CAST(sum(CASE WHEN p < 0.5 THEN neg ELSE 0 END) AS DOUBLE) AS tn5,
        CASE WHEN max(tot_pos) > 0 AND max(tot_neg) > 0
             THEN sum(neg * ((tp - pos) + pos / 2.0)) / (CAST(max(tot_pos) AS DOUBLE) * max(tot_neg)) END AS roc_auc,
        CASE WHEN max(tot_pos) > 0 AND max(tot_neg) > 0
             THEN sum(pos * CAST(tp AS DOUBLE) / (tp + fp)) / max(tot_pos) END AS pr_auc,
        sum(pos * (p - 1) * (p - 1) + neg * p * p) / sum(pos + neg) AS brier_score
    FROM cum GROUP BY model_run_id
),
wide AS (
    SELECT l.model_type, m.model_run_id,
        coalesce((tp5 + tn5) / nullif(tp5 + tn5 + fp5 + fn5, 0), 0) AS accuracy,
        coalesce(tp5 / nullif(tp5 + fp5, 0), 0) AS precision,
        coalesce(tp5 / nullif(tp5 + fn5, 0), 0) AS recall,
        coalesce(2 * tp5 / nullif(2 * tp5 + fp5 + fn5, 0), 0) AS f1,
        roc_auc, pr_auc, brier_score
    FROM m JOIN latest l USING (model_run_id)
),
best AS (
    SELECT model_type FROM wide WHERE model_type <> 'dummy' AND roc_auc IS NOT NULL
    ORDER BY roc_auc DESC, model_type LIMIT 1
),
imp AS (
    SELECT model_run_id, feature_name, round(avg(abs(shap_value)), 6) AS m FROM dattr JOIN latest USING (model_run_id)
    GROUP BY ALL
),
top AS (
    SELECT model_run_id, list(feature_name ORDER BY m DESC, feature_name)[1:3] AS top_features FROM imp GROUP BY model_run_id
),
cohort AS (
    SELECT model_run_id, count(*) AS records, count(*) FILTER (true_label = 1) AS positives FROM lp GROUP BY model_run_id
)
SELECT r.model_type, list_aggregate(list_transform(string_split(r.model_type, '_'),
           lambda x: upper(x[1]) || lower(x[2:])), 'string_agg', ' ') AS model_name,
       r.model_run_id, r.run_timestamp, r.random_seed, r.cv_folds, r.git_sha, r.hyperparameters,
       coalesce(records, 0) AS records, coalesce(positives, 0) AS positives,
       round(round(roc_auc, 6), 3) AS roc_auc, round(round(pr_auc, 6), 3) AS pr_auc,
       round(round(brier_score, 6), 3) AS brier_score,
       coalesce(r.model_type = (SELECT model_type FROM best), false) AS is_selected, top_features
FROM latest l JOIN model_runs r USING (model_run_id)
LEFT JOIN cohort USING (model_run_id) LEFT JOIN wide w USING (model_run_id) LEFT JOIN top USING (model_run_id)
