WITH c AS (
    SELECT model_run_id,
           CAST(count(*) FILTER (WHERE predicted_probability < 0.5 AND true_label <> 1) AS DOUBLE) AS tn,
           CAST(count(*) FILTER (WHERE predicted_probability >= 0.5 AND true_label <> 1) AS DOUBLE) AS fp,
           CAST(count(*) FILTER (WHERE predicted_probability < 0.5 AND true_label = 1) AS DOUBLE) AS fn,
           CAST(count(*) FILTER (WHERE predicted_probability >= 0.5 AND true_label = 1) AS DOUBLE) AS tp
    FROM dpred GROUP BY model_run_id)
SELECT model_run_id,
       coalesce((tp + tn) / nullif(tp + tn + fp + fn, 0), 0) AS accuracy,
       coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM c
