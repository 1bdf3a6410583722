WITH grp AS (
    SELECT model_run_id, fold, predicted_probability AS p, true_label FROM dpred
    UNION ALL
    SELECT model_run_id, NULL AS fold, predicted_probability, true_label FROM dpred
),
counts AS (
    SELECT model_run_id, fold, p, sum(CASE WHEN true_label = 1 THEN 1 ELSE 0 END) AS pos,
           sum(CASE WHEN true_label = 1 THEN 0 ELSE 1 END) AS neg
    FROM grp GROUP BY model_run_id, fold, p
),
cum AS (
    SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
           sum(pos) OVER (PARTITION BY model_run_id, fold) AS tot_pos,
           sum(neg) OVER (PARTITION BY model_run_id, fold) AS tot_neg
    FROM counts
    WINDOW w AS (PARTITION BY model_run_id, fold ORDER BY p DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
m AS (
    SELECT model_run_id, fold,
        CAST(sum(CASE WHEN p >= 0.5 THEN pos ELSE 0 END) AS DOUBLE) AS tp5,
        CAST(sum(CASE WHEN p >= 0.5 THEN neg ELSE 0 END) AS DOUBLE) AS fp5,
        CAST(sum(CASE WHEN p < 0.5 THEN pos ELSE 0 END) AS DOUBLE) AS fn5,
        CAST(sum(CASE WHEN p < 0.5 THEN neg ELSE 0 END) AS DOUBLE) AS tn5,
        CASE WHEN max(tot_pos) > 0 AND max(tot_neg) > 0
             THEN sum(neg * ((tp - pos) + pos / 2.0)) / (CAST(max(tot_pos) AS DOUBLE) * max(tot_neg)) END AS roc_auc,
        CASE WHEN max(tot_pos) > 0 AND max(tot_neg) > 0
             THEN sum(pos * CAST(tp AS DOUBLE) / (tp + fp)) / max(tot_pos) END AS pr_auc,
        sum(pos * (p - 1) * (p - 1) + neg * p * p) / sum(pos + neg) AS brier_score
    FROM cum GROUP BY model_run_id, fold
),
wide AS (
    SELECT model_run_id, fold,
        coalesce((tp5 + tn5) / nullif(tp5 + tn5 + fp5 + fn5, 0), 0) AS accuracy,
        coalesce(tp5 / nullif(tp5 + fp5, 0), 0) AS precision,
        coalesce(tp5 / nullif(tp5 + fn5, 0), 0) AS recall,
        coalesce(2 * tp5 / nullif(2 * tp5 + fp5 + fn5, 0), 0) AS f1,
        roc_auc, pr_auc, brier_score
    FROM m
)
SELECT model_run_id, fold, metric_name, round(metric_value, 6) AS metric_value
FROM wide UNPIVOT (metric_value FOR metric_name IN (accuracy, precision, recall, f1, roc_auc, pr_auc, brier_score))
