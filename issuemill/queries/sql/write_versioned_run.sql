SELECT run_name, project, count(*) AS n_open, count(*) FILTER (assignee IS NULL) AS n_unassigned
FROM (
  FROM versions
  JOIN (VALUES
    ('Results_01_02_2024(09.30.00)', TIMESTAMP '2024-02-01 09:30:00'),
    ('Results_01_03_2024(18.05.09)', TIMESTAMP '2024-03-01 18:05:09'),
    ('quarter_end', TIMESTAMP '2024-04-01 00:00:00')) runs(run_name, run_time)
  ON changed_at IS NULL OR changed_at <= run_time
  QUALIFY version_no = max(version_no) OVER (PARTITION BY run_name, issue_key))
WHERE is_open
GROUP BY ALL
