SELECT project, date_trunc('hour', changed_at) AS hour_start, count(*) AS n_updates,
  count(*) FILTER (is_deleted) AS n_deletions, count(DISTINCT issue_key) AS n_issues,
  count(*) FILTER (received_at > changed_at + INTERVAL 1 HOUR) AS n_late
FROM (SELECT DISTINCT * EXCLUDE (fields) FROM issue_updates)
GROUP BY ALL
