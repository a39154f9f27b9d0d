SELECT *, NULL::VARCHAR AS fault
FROM (VALUES
  ('all', (SELECT count(*) FROM all_listing)),
  ('open', (SELECT count(*) FROM open_listing)),
  ('by_item', (SELECT count(*) FROM item_listing)),
  ('contents', (SELECT 1 + count(*) FROM contents)),
  ('priority_counts', (SELECT 5 * count(*) FROM admitted)),
  ('digests', (SELECT count(*) FROM admitted)),
  ('info_cells', (SELECT count(*) FROM ({{info_cells}}))),
  ('denied_projects',
    (SELECT count(DISTINCT project) FROM report_requests ANTI JOIN projects USING (project)))
) AS datasets(dataset, n_rows)
