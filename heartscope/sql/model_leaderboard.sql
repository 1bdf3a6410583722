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
    SELECT model_run_id,
        round(round(coalesce((tp5 + tn5) / nullif(tp5 + tn5 + fp5 + fn5, 0), 0), 6), 3) AS accuracy,
        round(round(coalesce(tp5 / nullif(tp5 + fp5, 0), 0), 6), 3) AS precision,
        round(round(coalesce(tp5 / nullif(tp5 + fn5, 0), 0), 6), 3) AS recall,
        round(round(coalesce(2 * tp5 / nullif(2 * tp5 + fp5 + fn5, 0), 0), 6), 3) AS f1,
        round(round(roc_auc, 6), 3) AS roc_auc, round(round(pr_auc, 6), 3) AS pr_auc,
        round(round(brier_score, 6), 3) AS brier_score
    FROM m
)
SELECT l.model_type, l.model_run_id,
       CAST(row_number() OVER (ORDER BY w.roc_auc DESC NULLS LAST, l.model_type) AS INTEGER) AS position,
       w.accuracy, w.precision, w.recall, w.f1, w.roc_auc, w.pr_auc, w.brier_score
FROM latest l LEFT JOIN wide w USING (model_run_id)
