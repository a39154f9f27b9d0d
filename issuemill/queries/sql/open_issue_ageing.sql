SELECT project, coalesce(priority, '') AS priority, count(*) AS n_open,
  count(*) FILTER (age BETWEEN 0 AND 6) AS n_0_6,
  count(*) FILTER (age BETWEEN 7 AND 29) AS n_7_29,
  count(*) FILTER (age BETWEEN 30 AND 89) AS n_30_89,
  count(*) FILTER (age BETWEEN 90 AND 364) AS n_90_364,
  count(*) FILTER (age >= 365) AS n_365_up,
  count(*) FILTER (age IS NULL) AS n_undated,
  max(age) AS max_age_days, avg(age) AS mean_age_days
FROM (
  SELECT *, if(created_ms > run_ms, 0, (run_ms - created_ms) // 86400000) AS age
  FROM marked JOIN dates USING (seq) WHERE is_open)
GROUP BY ALL
