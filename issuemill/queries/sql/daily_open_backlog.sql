WITH days AS (
  SELECT unnest(generate_series(DATE '2024-02-01', DATE '2024-03-31', INTERVAL 1 DAY))::DATE
    AS report_date
), states AS (
  SELECT project, report_date, is_open, priority, assignee
  FROM versions JOIN days ON changed_at IS NULL OR changed_at::DATE <= report_date
  QUALIFY version_no = max(version_no) OVER (PARTITION BY issue_key, report_date)
)
SELECT project, report_date, count(*) FILTER (is_open) AS n_open,
  count(*) FILTER (is_open AND priority = 'P1 V. High') AS n_p1,
  count(*) FILTER (is_open AND assignee IS NULL) AS n_unassigned
FROM projects JOIN days ON true LEFT JOIN states USING (project, report_date)
GROUP BY ALL
