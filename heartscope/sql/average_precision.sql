SELECT model_run_id, sum(pos * CAST(tp AS DOUBLE) / (tp + fp)) / max(tot_pos) AS average_precision
FROM score_cum GROUP BY model_run_id HAVING max(tot_pos) > 0
