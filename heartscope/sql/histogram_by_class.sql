WITH l AS (
    SELECT target_binary, feature, value FROM (
        SELECT target_binary, CAST(age AS DOUBLE) AS age, CAST(trestbps AS DOUBLE) AS trestbps,
               CAST(chol AS DOUBLE) AS chol, CAST(thalach AS DOUBLE) AS thalach, oldpeak
        FROM clean WHERE target_binary IS NOT NULL)
    UNPIVOT (value FOR feature IN (age, trestbps, chol, thalach, oldpeak))
),
r AS (SELECT feature, min(value) AS lo, max(value) AS hi, (max(value) - min(value)) / 30 AS w FROM l GROUP BY feature),
p AS (
    SELECT l.feature, l.target_binary,
           CASE WHEN r.hi = r.lo THEN 1
                ELSE 1 + (SELECT count(*) FROM range(1, 30) e(i) WHERE l.value >= r.lo + e.i * r.w) END AS bin
    FROM l JOIN r USING (feature)
),
c AS (SELECT feature, target_binary, bin, count(*) AS n FROM p GROUP BY ALL),
sk AS (SELECT r.feature, r.lo, r.w, b.bin, t.target_binary
       FROM r, (SELECT CAST(i AS INTEGER) AS bin FROM range(1, 31) x(i)) b, (VALUES (0), (1)) t(target_binary))
SELECT sk.feature, sk.bin, sk.lo + (sk.bin - 1) * sk.w AS bin_lo, sk.lo + sk.bin * sk.w AS bin_hi, sk.target_binary,
       coalesce(c.n, 0) AS n
FROM sk LEFT JOIN c USING (feature, bin, target_binary)
