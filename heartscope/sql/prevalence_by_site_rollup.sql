SELECT site_code, age_band, grouping(site_code) = 1 AS is_total_site, grouping(age_band) = 1 AS is_total_band,
       count(*) AS n, count(*) FILTER (WHERE target_binary = 1) AS positives,
       CAST(count(*) FILTER (WHERE target_binary = 1) AS DOUBLE) / count(*) AS prevalence
FROM banded WHERE target_binary IS NOT NULL
GROUP BY ROLLUP (site_code, age_band)
