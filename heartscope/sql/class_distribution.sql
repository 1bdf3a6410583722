SELECT target_binary, count(*) AS n, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM clean WHERE target_binary IS NOT NULL GROUP BY target_binary
