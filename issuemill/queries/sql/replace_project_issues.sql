WITH newest AS (SELECT project, max(fetch_id) AS fetch_id FROM complete_fetches GROUP BY project)
SELECT project, row_number() OVER (PARTITION BY project ORDER BY seq, issue_offset) AS row_no,
  fetch_id, issue_key, summary
FROM (
  FROM flat ANTI JOIN newest USING (project)
  UNION ALL BY NAME
  FROM elements SEMI JOIN newest USING (project, fetch_id))
