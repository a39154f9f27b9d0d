WITH RECURSIVE pointers AS (
  SELECT issue_key, arg_max(name, comment_no) AS points_to
  FROM (
    SELECT *, regexp_extract(body, '(?s).*Duplicate of ([A-Za-z0-9_-]+)', 1) AS name FROM embedded)
  WHERE name <> '' AND seq IN (SELECT seq FROM latest WHERE resolution = 'Duplicate')
  GROUP BY issue_key
), walks(issue_key, name, visited) AS (
  SELECT issue_key, points_to, [issue_key] FROM pointers
  UNION ALL
  SELECT w.issue_key, p.points_to, list_append(visited, name)
  FROM walks w JOIN pointers p ON p.issue_key = name
  WHERE NOT list_contains(visited, name)
)
SELECT issue_key, points_to,
  CASE WHEN name IS NULL THEN 'loop' WHEN name IN (SELECT issue_key FROM issues) THEN 'root'
    ELSE 'missing' END AS outcome,
  name AS root_key, len(visited) AS n_steps
FROM pointers
LEFT JOIN (FROM walks WHERE name NOT IN (SELECT issue_key FROM pointers)) USING (issue_key)
