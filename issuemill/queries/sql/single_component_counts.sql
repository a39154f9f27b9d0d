WITH named AS (
  SELECT DISTINCT seq, unnest([c.name FOR c IN fields.components IF c.name <> '']) AS component
  FROM issues
), partners AS (
  SELECT project, a.component, b.component AS top_partner
  FROM named a JOIN named b USING (seq) JOIN issues USING (seq)
  WHERE a.component <> b.component
  GROUP BY project, a.component, b.component
  QUALIFY row_number() OVER (
    PARTITION BY project, a.component ORDER BY count(*) DESC, b.component) = 1
)
SELECT project, coalesce(component, '') AS component, count(*) AS n_issues,
  count(*) FILTER (is_open) AS n_open, count(*) FILTER (n_names > 1) AS n_shared, top_partner
FROM marked
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY seq) AS n_names FROM named) USING (seq)
LEFT JOIN partners USING (project, component)
GROUP BY ALL
