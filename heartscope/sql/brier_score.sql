SELECT model_run_id, brier_score,
       CAST(row_number() OVER (ORDER BY brier_score, model_run_id) AS INTEGER) AS brier_rank
FROM (SELECT model_run_id, avg((predicted_probability - true_label) * (predicted_probability - true_label)) AS brier_score
      FROM dpred GROUP BY model_run_id)
