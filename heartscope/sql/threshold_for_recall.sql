SELECT l.model_type, c.model_run_id, c.p AS threshold, CAST(c.tp AS BIGINT) AS tp, CAST(c.fp AS BIGINT) AS fp,
       CAST(c.tot_pos - c.tp AS BIGINT) AS fn, CAST(c.tot_neg - c.fp AS BIGINT) AS tn,
       CAST(c.tp AS DOUBLE) / (c.tp + c.fp) AS precision, CAST(c.tp AS DOUBLE) / c.tot_pos AS recall
FROM score_cum c JOIN latest l USING (model_run_id)
WHERE c.tot_pos > 0 AND CAST(c.tp AS DOUBLE) / c.tot_pos >= CAST(0.85 AS DOUBLE)
QUALIFY row_number() OVER (PARTITION BY c.model_run_id ORDER BY c.p DESC) = 1
