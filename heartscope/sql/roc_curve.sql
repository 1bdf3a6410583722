WITH pts AS (
    SELECT model_run_id, 1 AS ord_a, NULL AS p, 0 AS tp, 0 AS fp, tot_pos, tot_neg FROM (
        SELECT DISTINCT model_run_id, tot_pos, tot_neg FROM score_cum WHERE tot_pos > 0 AND tot_neg > 0)
    UNION ALL
    SELECT model_run_id, 2, p, tp, fp, tot_pos, tot_neg FROM score_cum WHERE tot_pos > 0 AND tot_neg > 0
),
marked AS (
    SELECT *, lag(tp) OVER w AS ptp, lead(tp) OVER w AS ntp, lag(fp) OVER w AS pfp, lead(fp) OVER w AS nfp
    FROM pts WINDOW w AS (PARTITION BY model_run_id ORDER BY ord_a, p DESC)
),
kept AS (
    SELECT * FROM marked
    WHERE ptp IS NULL OR ntp IS NULL OR ptp - 2 * tp + ntp <> 0 OR pfp - 2 * fp + nfp <> 0
)
SELECT model_run_id, CAST(row_number() OVER (PARTITION BY model_run_id ORDER BY ord_a, p DESC) AS INTEGER) AS point,
       CAST(fp AS DOUBLE) / tot_neg AS fpr, CAST(tp AS DOUBLE) / tot_pos AS tpr
FROM kept
