SELECT project, min(request_no) AS first_request_no, count(*) AS n_requests,
  project_name IS NOT NULL AS is_admitted, project_name,
  CASE WHEN project_name IS NOT NULL THEN
    row_number() OVER (PARTITION BY project_name IS NULL ORDER BY min(request_no))
  END AS report_order
FROM report_requests LEFT JOIN projects USING (project)
GROUP BY project, project_name
