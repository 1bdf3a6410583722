SELECT age_band, n, positives, prevalence,
       row_number() OVER (ORDER BY prevalence DESC, age_band) = 1 AS is_highest
FROM (SELECT age_band, count(*) AS n, count(*) FILTER (WHERE target_binary = 1) AS positives,
             CAST(count(*) FILTER (WHERE target_binary = 1) AS DOUBLE) / count(*) AS prevalence
      FROM banded WHERE age_band IS NOT NULL AND target_binary IS NOT NULL GROUP BY age_band)
