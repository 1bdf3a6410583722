SELECT model_run_id, point, recall, precision, baseline FROM (
    SELECT model_run_id, CAST(row_number() OVER (PARTITION BY model_run_id ORDER BY p DESC) AS INTEGER) AS point,
           CAST(tp AS DOUBLE) / tot_pos AS recall, CAST(tp AS DOUBLE) / (tp + fp) AS precision,
           CAST(tot_pos AS DOUBLE) / (tot_pos + tot_neg) AS baseline
    FROM score_cum WHERE tot_pos > 0
    UNION ALL
    SELECT DISTINCT model_run_id, 0, 0.0, 1.0, CAST(tot_pos AS DOUBLE) / (tot_pos + tot_neg)
    FROM score_cum WHERE tot_pos > 0)
