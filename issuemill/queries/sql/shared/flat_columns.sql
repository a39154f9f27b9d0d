-- The report's 17 columns, from issue_key and fields.
issue_key,
fields.summary AS summary,
fields.status.name AS status,
fields.issuetype.name AS issue_type,
CASE WHEN len(fields.customfield_10003) = 0 THEN '' ELSE
  [CASE WHEN contains(rest, ',') THEN split_part(rest, ',', 1) ELSE left(rest, -1) END
   FOR rest IN [substr(s, strpos(s, 'name=') + 5) FOR s IN fields.customfield_10003]][1]
END AS sprint,
fields.customfield_11100.value AS bug_type,
CASE WHEN fields.components IS NOT NULL THEN
  coalesce(list_aggregate([c.name FOR c IN fields.components], 'string_agg', ','), '')
END AS components,
fields.priority.name AS priority,
fields.assignee.displayName AS assignee,
fields.reporter.displayName AS reporter,
[if(d = '', '', d[9:10] || '/' || d[6:7] || '/' || d[1:4] || ' ' || d[12:19])
 FOR d IN [fields.created]][1] AS date_created,
[if(d = '', '', d[9:10] || '/' || d[6:7] || '/' || d[1:4] || ' ' || d[12:19])
 FOR d IN [fields.updated]][1] AS date_updated,
fields.resolution.name AS resolution,
fields.description AS description,
fields.customfield_10101.value AS environment,
fields.customfield_10405.value AS severity,
CASE WHEN fields.comment.comments IS NOT NULL THEN coalesce(
  ['[' || c.author.displayName || ', ' || c.updated[9:10] || '/' || c.updated[6:7] || '/'
   || c.updated[1:4] || ' ' || c.updated[12:19] || '] ' || c.body
   FOR c IN fields.comment.comments][-1], '')
END AS latest_comment
