WITH entries AS (
  SELECT issue_key, version_no, project, changed_at, coalesce(status, '') AS to_status,
    lag(coalesce(status, '')) OVER (PARTITION BY issue_key ORDER BY version_no) AS from_status
  FROM versions WHERE NOT is_deleted
  QUALIFY from_status IS DISTINCT FROM to_status
)
SELECT project, from_status, to_status, count(*) AS n_moves, count(DISTINCT issue_key) AS n_issues,
  count(stay) AS n_timed, avg(stay) / 3.6e9 AS mean_stay_hours
FROM (
  SELECT *, epoch_us(changed_at)
    - lag(epoch_us(changed_at)) OVER (PARTITION BY issue_key ORDER BY version_no) AS stay
  FROM entries)
WHERE from_status IS NOT NULL
GROUP BY ALL
