WITH reported AS (
  SELECT fetch_id, project, title_middle, min(fetched_at) AS started_at
  FROM search_pages JOIN complete_fetches USING (fetch_id, project) JOIN admitted USING (project)
  GROUP BY ALL
)
SELECT fetch_id, project,
  'All ' || project || ' Bugs' || title_middle || count(issue_offset)
    || strftime(started_at, ' [%d/%m/%Y (%H:%M:%S)]') AS title,
  count(issue_offset) AS n_issues,
  count(*) FILTER (is_open) AS n_open,
  count(DISTINCT coalesce(components, '')) FILTER (is_open) AS n_sections,
  count(*) FILTER (is_open AND priority = 'P1 V. High') AS n_p1,
  count(*) FILTER (is_open AND priority = 'P2 High') AS n_p2,
  count(*) FILTER (is_open AND priority = 'P3 Medium') AS n_p3,
  count(*) FILTER (is_open AND priority = 'P4 Low') AS n_p4,
  count(*) FILTER (is_open AND priority = 'P5 V. Low') AS n_p5
FROM reported LEFT JOIN (SELECT *, {{is_open}} AS is_open FROM fetched t) USING (fetch_id, project)
GROUP BY fetch_id, project, title_middle, started_at
