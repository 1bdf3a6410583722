WITH roc_pts AS (
    SELECT model_run_id, 1 AS ord_a, NULL AS p, 0 AS tp, 0 AS fp, tot_pos, tot_neg FROM (
        SELECT DISTINCT model_run_id, tot_pos, tot_neg FROM score_cum WHERE tot_pos > 0 AND tot_neg > 0)
    UNION ALL
    SELECT model_run_id, 2, p, tp, fp, tot_pos, tot_neg FROM score_cum WHERE tot_pos > 0 AND tot_neg > 0
),
roc AS (
    SELECT model_run_id, ord_a, p, CAST(fp AS DOUBLE) / tot_neg AS x, CAST(tp AS DOUBLE) / tot_pos AS y FROM roc_pts
),
roc_area AS (
    SELECT model_run_id, 'roc' AS curve,
           coalesce(sum((x - px) * (y + py) / 2), 0.0) AS area
    FROM (SELECT *, lag(x) OVER w AS px, lag(y) OVER w AS py FROM roc
          WINDOW w AS (PARTITION BY model_run_id ORDER BY ord_a, p DESC))
    GROUP BY model_run_id
),
pr AS (
    SELECT model_run_id, 1 AS ord_a, p, CAST(tp AS DOUBLE) / tot_pos AS x, CAST(tp AS DOUBLE) / (tp + fp) AS y
    FROM score_cum WHERE tot_pos > 0
    UNION ALL
    SELECT DISTINCT model_run_id, 0, NULL, 0.0, 1.0 FROM score_cum WHERE tot_pos > 0
),
pr_area AS (
    SELECT model_run_id, 'pr' AS curve, coalesce(sum((x - px) * (y + py) / 2), 0.0) AS area
    FROM (SELECT *, lag(x) OVER w AS px, lag(y) OVER w AS py FROM pr
          WINDOW w AS (PARTITION BY model_run_id ORDER BY ord_a, p DESC))
    GROUP BY model_run_id
)
SELECT * FROM roc_area UNION ALL SELECT * FROM pr_area
