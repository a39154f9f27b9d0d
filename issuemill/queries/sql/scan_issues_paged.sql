WITH needed AS (
  SELECT fetch_id, project, total AS planned_total, n_issues AS page_size,
    unnest(range(0, greatest(total, 1), greatest(n_issues, 1))) AS start_at
  FROM standing WHERE standing.start_at = 0
), served AS (
  FROM needed LEFT JOIN standing USING (fetch_id, project, start_at)
  WINDOW whole AS (PARTITION BY fetch_id, project)
  QUALIFY sum(n_issues) OVER whole = planned_total AND bool_and(coalesce(
    total = planned_total AND n_issues = least(page_size, total - start_at), false)) OVER whole
)
SELECT fetch_id, project, issue_offset, issue_key, summary
FROM elements SEMI JOIN served USING (page_id)
