SELECT project, count(seq) AS n_issues,
  'All ' || project || ' Bugs' || title_middle || count(seq) || ' [01/02/2024 (09:30:00)]' AS title
FROM admitted LEFT JOIN issues USING (project)
GROUP BY project, title_middle
