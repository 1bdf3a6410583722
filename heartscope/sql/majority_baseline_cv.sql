WITH f AS (
    SELECT record_id, target_binary,
           CAST((row_number() OVER (ORDER BY target_binary, md5('42:' || CAST(record_id AS VARCHAR)), record_id) - 1) % 10 + 1
                AS INTEGER) AS fold
    FROM clean WHERE target_binary IS NOT NULL
),
c AS (SELECT fold, count(*) FILTER (WHERE target_binary = 1) AS pos, count(*) FILTER (WHERE target_binary = 0) AS neg
      FROM f GROUP BY fold),
t AS (SELECT sum(pos) AS tp, sum(neg) AS tn FROM c)
SELECT f.record_id, f.fold,
       CASE WHEN t.tp - c.pos > t.tn - c.neg THEN 1 ELSE 0 END AS predicted_class,
       CASE WHEN t.tp - c.pos > t.tn - c.neg THEN 1.0 ELSE 0.0 END AS predicted_probability,
       f.target_binary AS true_label
FROM f JOIN c USING (fold), t
