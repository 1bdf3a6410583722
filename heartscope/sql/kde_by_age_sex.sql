WITH l AS (SELECT sex, target_binary, CAST(age AS DOUBLE) AS value FROM clean
           WHERE target_binary IS NOT NULL AND sex IS NOT NULL AND age IS NOT NULL),
s AS (
    SELECT sex, target_binary, count(*) AS n, stddev_samp(value) AS sd, min(value) AS mn, max(value) AS mx
    FROM l GROUP BY sex, target_binary HAVING count(*) >= 2 AND stddev_samp(value) > 0
),
h AS (SELECT *, 0.9 * sd * pow(CAST(n AS DOUBLE), -0.2) AS bw FROM s),
g AS (
    SELECT h.*, CAST(p.i AS INTEGER) AS point, (mn - 3 * bw) + (p.i - 1) * ((mx + 3 * bw) - (mn - 3 * bw)) / 199 AS x
    FROM h, range(1, 201) p(i)
)
SELECT g.sex, g.target_binary, g.n, g.point, g.x,
       sum(exp(-0.5 * ((g.x - l.value) / g.bw) * ((g.x - l.value) / g.bw))) / (g.n * g.bw * sqrt(2 * pi())) AS density
FROM g JOIN l USING (sex, target_binary)
GROUP BY g.sex, g.target_binary, g.point, g.x, g.n, g.bw
