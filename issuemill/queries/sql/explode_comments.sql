SELECT seq, comment_no, issue_key, author, body,
  updated[9:10] || '/' || updated[6:7] || '/' || updated[1:4] || ' ' || updated[12:19] AS updated
FROM embedded
