SELECT model_run_id, sum(neg * ((tp - pos) + pos / 2.0)) / (CAST(max(tot_pos) AS DOUBLE) * max(tot_neg)) AS roc_auc
FROM score_cum GROUP BY model_run_id HAVING max(tot_pos) > 0 AND max(tot_neg) > 0
