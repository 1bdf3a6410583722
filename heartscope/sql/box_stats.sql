WITH l AS (
    SELECT target_binary, feature, value FROM (
        SELECT target_binary, CAST(age AS DOUBLE) AS age, CAST(trestbps AS DOUBLE) AS trestbps,
               CAST(chol AS DOUBLE) AS chol, CAST(thalach AS DOUBLE) AS thalach, oldpeak
        FROM clean WHERE target_binary IS NOT NULL)
    UNPIVOT (value FOR feature IN (age, trestbps, chol, thalach, oldpeak))
),
q AS (
    SELECT feature, target_binary, count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
           quantile_cont(value, 0.75) AS q3
    FROM l GROUP BY feature, target_binary
)
SELECT q.feature, q.target_binary, q.n, q.q1, q.median, q.q3,
       min(l.value) FILTER (WHERE l.value >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       max(l.value) FILTER (WHERE l.value <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       count(*) FILTER (WHERE l.value < q.q1 - 1.5 * (q.q3 - q.q1) OR l.value > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM q JOIN l USING (feature, target_binary)
GROUP BY q.feature, q.target_binary, q.n, q.q1, q.median, q.q3
