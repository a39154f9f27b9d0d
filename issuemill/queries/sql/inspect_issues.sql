WITH found AS (
  SELECT lookup_id, issue_key, wants_fresh, max(seq) AS seq
  FROM issue_lookups JOIN issues USING (issue_key) SEMI JOIN projects USING (project)
  GROUP BY ALL
)
SELECT lookup_id, comment_no, issue_key, origin, author, body,
  updated[9:10] || '/' || updated[6:7] || '/' || updated[1:4] || ' ' || updated[12:19] AS updated
FROM (
  SELECT *, 'embedded' AS origin
  FROM found JOIN embedded USING (seq, issue_key)
  WHERE NOT wants_fresh
  UNION ALL BY NAME
  SELECT *, 'fresh' AS origin
  FROM found JOIN read_comments USING (issue_key) SEMI JOIN newest_reads USING (thread_id)
  WHERE wants_fresh IS NOT false)
