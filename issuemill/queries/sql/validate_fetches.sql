SELECT fetch_id, project, n_requests, n_bad, coalesce(n_issues, 0) AS n_issues,
  coalesce(n_keys, 0) AS n_keys, total, coalesce(verdict, 'no_data') AS verdict
FROM (
  SELECT fetch_id, project, count(*) AS n_requests, count(*) FILTER (NOT is_good) AS n_bad
  FROM answers GROUP BY ALL)
LEFT JOIN fetches USING (fetch_id, project)
LEFT JOIN (SELECT fetch_id, project, count(DISTINCT issue_key) AS n_keys FROM elements GROUP BY ALL)
  USING (fetch_id, project)
