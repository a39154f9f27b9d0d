WITH steps AS (
  SELECT *, changed_at > INTERVAL 30 MINUTE
    + lag(changed_at) OVER (PARTITION BY issue_key ORDER BY version_no) AS follows_gap
  FROM versions WHERE update_id IS NOT NULL
)
SELECT issue_key, min(changed_at) AS started_at, max(changed_at) AS ended_at, count(*) AS n_updates,
  last(update_id ORDER BY version_no) AS last_update_id,
  last(status ORDER BY version_no) AS last_status
FROM (
  SELECT *, count(*) FILTER (follows_gap) OVER (PARTITION BY issue_key ORDER BY version_no) AS burst
  FROM steps)
GROUP BY issue_key, burst
