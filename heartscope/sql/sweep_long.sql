WITH t AS (SELECT i / 20.0 AS threshold FROM range(1, 20) r(i)),
c AS (
    SELECT model_run_id, threshold,
        count(*) FILTER (WHERE predicted_probability >= threshold AND true_label = 1) AS tp,
        count(*) FILTER (WHERE predicted_probability >= threshold AND true_label <> 1) AS fp,
        count(*) FILTER (WHERE predicted_probability < threshold AND true_label = 1) AS fn
    FROM dpred, t GROUP BY model_run_id, threshold
),
w AS (
    SELECT model_run_id, threshold,
        round(coalesce(CAST(tp AS DOUBLE) / nullif(tp + fp, 0), 0), 4) AS precision,
        round(coalesce(CAST(tp AS DOUBLE) / nullif(tp + fn, 0), 0), 4) AS recall,
        round(coalesce(CAST(2 * tp AS DOUBLE) / nullif(2 * tp + fp + fn, 0), 0), 4) AS f1
    FROM c
)
SELECT model_run_id, threshold, metric, value FROM w UNPIVOT (value FOR metric IN (precision, recall, f1))
