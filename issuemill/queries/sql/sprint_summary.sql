SELECT project, sprint, count(*) AS n_issues,
  count(*) FILTER (names[1] = sprint) AS n_started,
  count(*) FILTER (names[-1] <> sprint) AS n_carried_over,
  count(*) FILTER (names[-1] = sprint AND resolution IS NOT NULL) AS n_resolved,
  count(*) FILTER (names[-1] = sprint AND resolution IS NULL) AS n_left
FROM (
  SELECT *, unnest(list_distinct(names)) AS sprint
  FROM (
    SELECT project, resolution, [regexp_extract(s, '(?s)name=(.*?)(,|.?$)', 1)
      FOR s IN fields.customfield_10003 IF contains(s, 'name=')] AS names
    FROM latest))
GROUP BY ALL
