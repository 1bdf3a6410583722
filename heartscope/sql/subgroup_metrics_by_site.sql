WITH lp AS (SELECT p.*, l.model_type FROM dpred p JOIN latest l USING (model_run_id)),
j AS (SELECT lp.*, c.site_code FROM lp JOIN current c USING (record_id)),
counts AS (
    SELECT model_type, site_code, predicted_probability AS p, sum(CASE WHEN true_label = 1 THEN 1 ELSE 0 END) AS pos,
           sum(CASE WHEN true_label = 1 THEN 0 ELSE 1 END) AS neg
    FROM j GROUP BY ALL
),
cum AS (
    SELECT *, sum(pos) OVER w AS tp, sum(pos) OVER g AS tot_pos, sum(neg) OVER g AS tot_neg
    FROM counts
    WINDOW w AS (PARTITION BY model_type, site_code ORDER BY p DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           g AS (PARTITION BY model_type, site_code)
)
SELECT model_type, site_code, max(tot_pos) + max(tot_neg) AS n,
       round(sum(neg * ((tp - pos) + pos / 2.0)) / (CAST(max(tot_pos) AS DOUBLE) * max(tot_neg)), 3) AS roc_auc,
       round(CAST(sum(CASE WHEN p >= 0.5 THEN pos ELSE 0 END) AS DOUBLE) / max(tot_pos), 3) AS recall_at_threshold
FROM cum GROUP BY model_type, site_code
HAVING max(tot_pos) + max(tot_neg) >= 10 AND max(tot_pos) > 0 AND max(tot_neg) > 0
