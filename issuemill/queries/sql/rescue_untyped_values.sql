WITH RECURSIVE labels(field, member) AS (
  VALUES ('issuetype', 'name'), ('status', 'name'), ('priority', 'name'), ('resolution', 'name'),
    ('assignee', 'displayName'), ('reporter', 'displayName'), ('customfield_11100', 'value'),
    ('customfield_10101', 'value'), ('customfield_10405', 'value')
),
-- The JSON types that decoding takes at each path.
accepted(path, kind) AS (
  SELECT unnest(['', '/fields', '/fields/components[]', '/fields/comment',
    '/fields/comment/comments[]', '/fields/comment/comments[]/author']), 'OBJECT'
  UNION ALL SELECT unnest([
    '/fields/components', '/fields/customfield_10003', '/fields/comment/comments']), 'ARRAY'
  UNION ALL SELECT unnest(['/key', '/fields/summary', '/fields/description', '/fields/created',
    '/fields/updated', '/fields/components[]/name', '/fields/customfield_10003[]',
    '/fields/comment/comments[]/author/displayName', '/fields/comment/comments[]/body',
    '/fields/comment/comments[]/updated']), 'VARCHAR'
  UNION ALL SELECT '/fields/' || field, unnest(['OBJECT', 'VARCHAR']) FROM labels
  UNION ALL SELECT '/fields/' || field || '/' || member, 'VARCHAR' FROM labels
),
reached AS (
  SELECT page_id, item_index, project, issue_key, '' AS path, []::VARCHAR[] AS steps, element AS v
  FROM elements
  UNION ALL
  SELECT page_id, item_index, project, issue_key, path || coalesce('/' || url_encode(name), '[]'),
    list_append(steps, coalesce('.' || name, '[]')), member
  FROM (
    SELECT r.*, unnest(json_keys(v)) AS name,
      unnest(if(kind = 'ARRAY', json_extract(v, '$[*]'), json_extract(v, '$.*'))) AS member
    FROM reached r JOIN accepted a ON a.path = r.path AND kind = json_type(v))
),
lost AS (
  SELECT page_id, item_index, project, issue_key, steps[1:2] AS field_steps,
    coalesce(array_to_string(steps, ''), '')[2:] AS lost_path
  FROM reached r ANTI JOIN accepted a ON a.path = r.path AND kind = json_type(v)
  WHERE json_type(v) <> 'NULL'
)
SELECT page_id, item_index, project, issue_key,
  coalesce(array_to_string(field_steps, ''), '')[2:] AS field_path, lost_path
FROM (SELECT DISTINCT * FROM lost)
