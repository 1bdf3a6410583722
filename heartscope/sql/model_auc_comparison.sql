WITH lp AS (SELECT l.model_type, p.record_id, p.true_label AS y, p.predicted_probability AS p
            FROM dpred p JOIN latest l USING (model_run_id)),
shared AS (
    SELECT a.model_type AS model_a, b.model_type AS model_b, record_id, y, a.p AS pa, b.p AS pb
    FROM lp a JOIN lp b USING (record_id, y) WHERE a.model_type < b.model_type
),
duels AS (
    SELECT i.model_a, i.model_b, i.record_id AS i, j.record_id AS j,
           CASE WHEN i.pa > j.pa THEN 1.0 WHEN i.pa = j.pa THEN 0.5 ELSE 0.0 END::DOUBLE AS wa,
           CASE WHEN i.pb > j.pb THEN 1.0 WHEN i.pb = j.pb THEN 0.5 ELSE 0.0 END::DOUBLE AS wb
    FROM shared i JOIN shared j ON i.model_a = j.model_a AND i.model_b = j.model_b AND i.y = 1 AND j.y <> 1
),
u AS (SELECT model_a, model_b, i, avg(wa - wb) AS d FROM duels GROUP BY ALL),
v AS (SELECT model_a, model_b, j, avg(wa - wb) AS d FROM duels GROUP BY ALL),
us AS (SELECT model_a, model_b, count(*) AS n, var_samp(d) / count(*) AS e FROM u GROUP BY ALL HAVING count(*) > 1),
vs AS (SELECT model_a, model_b, count(*) AS n, var_samp(d) / count(*) AS e FROM v GROUP BY ALL HAVING count(*) > 1),
auc AS (SELECT model_a, model_b, avg(wa) AS auc_a, avg(wb) AS auc_b FROM duels GROUP BY ALL)
SELECT model_a, model_b, us.n + vs.n AS records, auc_a, auc_b, auc_a - auc_b AS auc_difference,
       sqrt(us.e + vs.e) AS standard_error,
       CASE WHEN us.e + vs.e > 1e-20 THEN (auc_a - auc_b) / sqrt(us.e + vs.e) END AS z_score
FROM auc JOIN us USING (model_a, model_b) JOIN vs USING (model_a, model_b)
