SELECT lookup_id, l.issue_key, thread_id,
  (epoch_us(fetched_at) - epoch_us(requested_at)) // 1000 AS wait_ms,
  CASE WHEN thread_id IS NOT NULL THEN coalesce(len(comments), 0)::INTEGER END AS n_comments
FROM issue_lookups l LEFT JOIN current_threads t
  ON t.issue_key = l.issue_key
  AND fetched_at BETWEEN requested_at AND requested_at + INTERVAL 10 MINUTE
WHERE wants_fresh IS NOT false
QUALIFY row_number() OVER (PARTITION BY lookup_id ORDER BY fetched_at, thread_id) = 1
