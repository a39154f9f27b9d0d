SELECT seq, issue_key, thread_id,
  CASE WHEN thread_id IS NULL THEN 'not_read'
    WHEN stored IS NOT DISTINCT FROM merged THEN 'same' ELSE 'changed' END AS outcome,
  len(stored)::INTEGER AS n_before, len(merged)::INTEGER AS n_after,
  coalesce(['[' || c.author.displayName || ', ' || c.updated[9:10] || '/' || c.updated[6:7] || '/'
    || c.updated[1:4] || ' ' || c.updated[12:19] || '] ' || c.body FOR c IN merged][-1], '')
    AS latest_comment
FROM (
  SELECT seq, issue_key, thread_id, coalesce(fields.comment.comments, []) AS stored,
    if(thread_id IS NULL, stored, coalesce(comments, [])) AS merged
  FROM issues LEFT JOIN newest_reads USING (issue_key))
