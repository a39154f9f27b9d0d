WITH totals AS (
  SELECT fetch_id, project, arg_max(total, page_id) AS total FROM standing GROUP BY ALL
), uncovered AS (
  SELECT fetch_id, project, total, unnest(range(total)) AS issue_offset FROM totals
  EXCEPT
  SELECT fetch_id, project, total, unnest(range(start_at, start_at + n_issues)) FROM standing
)
SELECT fetch_id, project, min(issue_offset) AS from_offset, max(issue_offset) + 1 AS to_offset,
  total
FROM (
  SELECT *, issue_offset - row_number() OVER (
    PARTITION BY fetch_id, project ORDER BY issue_offset) AS stretch
  FROM uncovered)
GROUP BY fetch_id, project, total, stretch
UNION ALL
SELECT DISTINCT fetch_id, project, 0, NULL, NULL
FROM search_pages ANTI JOIN totals USING (fetch_id, project)
