SELECT grouping(p, s, e)::INTEGER AS level, coalesce(p, '*') AS project,
  coalesce(s, '*') AS severity, coalesce(e, '*') AS environment, count(*) AS n_issues,
  count(*) FILTER (is_open) AS n_open, count(DISTINCT reporter) AS n_reporters
FROM (
  SELECT project AS p, coalesce(severity, '') AS s, coalesce(environment, '') AS e,
    is_open, reporter
  FROM marked)
GROUP BY CUBE (p, s, e)
HAVING count(*) > 0
