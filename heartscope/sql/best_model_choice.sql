WITH lp AS (SELECT p.* FROM dpred p JOIN latest USING (model_run_id)),
grp AS (
    SELECT model_run_id, fold, predicted_probability AS p, true_label FROM lp
    UNION ALL SELECT model_run_id, NULL, predicted_probability, true_label FROM lp
),
counts AS (
    SELECT model_run_id, fold, p, sum(CASE WHEN true_label = 1 THEN 1 ELSE 0 END) AS pos,
           sum(CASE WHEN true_label = 1 THEN 0 ELSE 1 END) AS neg
    FROM grp GROUP BY model_run_id, fold, p
),
cum AS (
    SELECT *, sum(pos) OVER w AS tp, sum(pos) OVER (PARTITION BY model_run_id, fold) AS tot_pos,
           sum(neg) OVER (PARTITION BY model_run_id, fold) AS tot_neg
    FROM counts
    WINDOW w AS (PARTITION BY model_run_id, fold ORDER BY p DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
auc AS (
    SELECT model_run_id, fold,
           round(sum(neg * ((tp - pos) + pos / 2.0)) / (CAST(max(tot_pos) AS DOUBLE) * max(tot_neg)), 6) AS roc_auc
    FROM cum GROUP BY model_run_id, fold HAVING max(tot_pos) > 0 AND max(tot_neg) > 0
),
fold_mean AS (
    SELECT 'fold_mean' AS rule, l.model_type, a.model_run_id, avg(a.roc_auc) AS roc_auc
    FROM auc a JOIN latest l USING (model_run_id) WHERE a.fold IS NOT NULL GROUP BY ALL
),
pooled AS (
    SELECT 'pooled' AS rule, l.model_type, a.model_run_id, a.roc_auc
    FROM auc a JOIN latest l USING (model_run_id) WHERE a.fold IS NULL AND l.model_type <> 'dummy'
)
SELECT rule, model_type, model_run_id, roc_auc FROM (
    SELECT *, row_number() OVER (PARTITION BY rule ORDER BY roc_auc DESC, model_type) AS rn_
    FROM (SELECT * FROM fold_mean UNION ALL SELECT * FROM pooled))
WHERE rn_ = 1
