SELECT seq, issue_key,
  if(summary = '', '', '[' || summary || ']') AS summary,
  string_split(string_split(description, chr(10))[1], chr(13))[1] AS description,
  if(len(fields.comment.comments) = 0, '', len(fields.comment.comments)::VARCHAR) AS comments,
  date_created, fields.updated AS date_updated
FROM flat
