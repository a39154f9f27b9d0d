SELECT seq, comment_no, issue_key, thread_id, author, body,
  updated[9:10] || '/' || updated[6:7] || '/' || updated[1:4] || ' ' || updated[12:19] AS updated
FROM issues JOIN read_comments USING (issue_key) SEMI JOIN newest_reads USING (thread_id)
