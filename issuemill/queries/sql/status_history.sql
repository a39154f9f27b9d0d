WITH steps AS (
  SELECT *, lead(changed_at) OVER in_order AS next_at,
    NOT is_deleted AND (lag(is_deleted, 1, true) OVER in_order
      OR lag(status) OVER in_order IS DISTINCT FROM status) AS is_start
  FROM versions WINDOW in_order AS (PARTITION BY issue_key ORDER BY version_no)
)
SELECT issue_key, period_no, first(project ORDER BY version_no) AS project, status,
  first(changed_at ORDER BY version_no) AS valid_from,
  last(next_at ORDER BY version_no) AS valid_to,
  count(*) AS n_versions
FROM (
  SELECT *,
    count(*) FILTER (is_start) OVER (PARTITION BY issue_key ORDER BY version_no) AS period_no
  FROM steps)
WHERE NOT is_deleted
GROUP BY issue_key, period_no, status
