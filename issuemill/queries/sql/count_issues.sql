SELECT project, project_name, count(seq) AS n_all, count(DISTINCT issue_key) AS n_keys,
  count(*) FILTER (is_open) AS n_open,
  count(*) FILTER (is_open AND priority_rank IS NOT NULL) AS n_counted,
  count(*) FILTER (is_open AND priority_rank IS NULL) AS n_uncounted
FROM admitted LEFT JOIN marked USING (project) LEFT JOIN priorities USING (priority)
GROUP BY ALL
