WITH l AS (
    SELECT target_binary, feature, level FROM (
        SELECT target_binary, sex, cp, restecg, slope, thal, CAST(fbs AS VARCHAR) AS fbs, CAST(exang AS VARCHAR) AS exang
        FROM clean WHERE target_binary IS NOT NULL)
    UNPIVOT (level FOR feature IN (sex, cp, restecg, slope, thal, fbs, exang))
),
levels AS (SELECT DISTINCT feature, level FROM l),
classes(target_binary) AS (VALUES (0), (1))
SELECT v.feature, v.level, c.target_binary,
       (SELECT count(*) FROM l WHERE l.feature = v.feature AND l.level = v.level AND l.target_binary = c.target_binary) AS n
FROM levels v, classes c
