WITH t AS (SELECT i / 20.0 AS threshold FROM range(1, 20) r(i)),
c AS (
    SELECT model_run_id, threshold,
        count(*) FILTER (WHERE predicted_probability >= threshold AND true_label = 1) AS tp,
        count(*) FILTER (WHERE predicted_probability >= threshold AND true_label <> 1) AS fp,
        count(*) FILTER (WHERE predicted_probability < threshold AND true_label <> 1) AS tn,
        count(*) FILTER (WHERE predicted_probability < threshold AND true_label = 1) AS fn
    FROM dpred, t GROUP BY model_run_id, threshold
),
s AS (
    SELECT model_run_id, threshold, tp, fp, tn, fn,
        round(coalesce(CAST(tp + tn AS DOUBLE) / nullif(tp + tn + fp + fn, 0), 0), 4) AS accuracy,
        round(coalesce(CAST(tp AS DOUBLE) / nullif(tp + fp, 0), 0), 4) AS precision,
        round(coalesce(CAST(tp AS DOUBLE) / nullif(tp + fn, 0), 0), 4) AS recall,
        round(coalesce(CAST(2 * tp AS DOUBLE) / nullif(2 * tp + fp + fn, 0), 0), 4) AS f1,
        coalesce(CAST(tp AS DOUBLE) / nullif(tp + fn, 0), 0) AS tpr,
        coalesce(CAST(fp AS DOUBLE) / nullif(fp + tn, 0), 0) AS fpr,
        row_number() OVER (PARTITION BY model_run_id ORDER BY abs(threshold - 0.5), threshold) AS rn_
    FROM c
)
SELECT * EXCLUDE (rn_) FROM s WHERE rn_ = 1
