SELECT model_run_id,
       count(*) FILTER (WHERE predicted_probability < 0.5 AND true_label <> 1) AS tn,
       count(*) FILTER (WHERE predicted_probability >= 0.5 AND true_label <> 1) AS fp,
       count(*) FILTER (WHERE predicted_probability < 0.5 AND true_label = 1) AS fn,
       count(*) FILTER (WHERE predicted_probability >= 0.5 AND true_label = 1) AS tp
FROM dpred GROUP BY model_run_id
