SELECT table_no + 1 AS table_index, table_name, table_no AS old_index, n_rows FROM contents
UNION ALL
SELECT 1, 'Info', 0, 5 * count(*) FROM admitted
UNION ALL
SELECT 0, 'Denied Projects', NULL, count(DISTINCT project)
FROM report_requests ANTI JOIN projects USING (project)
UNION ALL
SELECT 2 + (SELECT count(*) FROM contents), 'Unassigned Open Bugs', NULL, count(*)
FROM marked SEMI JOIN admitted USING (project)
WHERE is_open AND coalesce(assignee, '') = ''
