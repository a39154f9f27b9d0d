SELECT person AS assignee, count(*) AS n_open, count(DISTINCT project) AS n_projects,
  count(*) FILTER (priority IN ('P1 V. High', 'P2 High')) AS n_urgent,
  first(project ORDER BY n_in_project DESC, project) AS main_project,
  count(*) / sum(count(*)) OVER () AS share, rank() OVER (ORDER BY count(*) DESC) AS load_rank
FROM (
  SELECT *, coalesce(assignee, '') AS person,
    count(*) OVER (PARTITION BY coalesce(assignee, ''), project) AS n_in_project
  FROM latest WHERE is_open)
GROUP BY person
