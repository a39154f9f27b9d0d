SELECT issue_key, project, priority, assignee, make_timestamp(last_ms * 1000) AS last_activity,
  (run_ms - last_ms) // 86400000 AS idle_days
FROM (
  SELECT *, greatest(created_ms, updated_ms, comment_ms) AS last_ms
  FROM latest JOIN dates USING (seq) LEFT JOIN (
    SELECT seq, max(ms) AS comment_ms FROM embedded JOIN instants ON text = updated GROUP BY seq)
    USING (seq))
WHERE is_open AND (last_ms IS NULL OR idle_days >= 30)
