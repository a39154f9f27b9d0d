-- The rows of raw, which have an element and its summary, with fields typed as in issues.
SELECT * EXCLUDE (plain, labels), {
  summary: summary, description: plain[1], created: plain[2], updated: plain[3],
  issuetype: {name: labels[1]}, status: {name: labels[2]}, priority: {name: labels[3]},
  resolution: {name: labels[4]}, assignee: {displayName: labels[5]},
  reporter: {displayName: labels[6]}, customfield_11100: {value: labels[7]},
  customfield_10101: {value: labels[8]}, customfield_10405: {value: labels[9]},
  components: CASE WHEN json_type(element, '$.fields.components') = 'ARRAY' THEN [
    {name: if(json_type(c, '$.name') = 'VARCHAR', c ->> '$.name', NULL)}
    FOR c IN json_extract(element, '$.fields.components[*]')] END,
  customfield_10003: CASE WHEN json_type(element, '$.fields.customfield_10003') = 'ARRAY' THEN [
    if(json_type(s) = 'VARCHAR', s ->> '$', NULL)
    FOR s IN json_extract(element, '$.fields.customfield_10003[*]')] END,
  comment: {comments: CASE WHEN json_type(element, '$.fields.comment.comments') = 'ARRAY' THEN [
    {author: {displayName: if(
        json_type(c, '$.author.displayName') = 'VARCHAR', c ->> '$.author.displayName', NULL)},
      body: if(json_type(c, '$.body') = 'VARCHAR', c ->> '$.body', NULL),
      updated: if(json_type(c, '$.updated') = 'VARCHAR', c ->> '$.updated', NULL)}
    FOR c IN json_extract(element, '$.fields.comment.comments[*]')] END}
} AS fields
FROM (
  SELECT *,
    [if(json_type(element, p) = 'VARCHAR', element ->> p, NULL)
     FOR p IN ['/fields/description', '/fields/created', '/fields/updated']] AS plain,
    [CASE WHEN json_type(element, '/fields/' || p) = 'VARCHAR' THEN element ->> ('/fields/' || p)
       WHEN json_type(element, '/fields/' || split_part(p, '/', 1)) = 'VARCHAR'
         THEN element ->> ('/fields/' || split_part(p, '/', 1)) END
     FOR p IN ['issuetype/name', 'status/name', 'priority/name', 'resolution/name',
       'assignee/displayName', 'reporter/displayName', 'customfield_11100/value',
       'customfield_10101/value', 'customfield_10405/value']] AS labels
  FROM raw)
