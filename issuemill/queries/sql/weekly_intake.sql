WITH lives AS (
  SELECT project, date_trunc('week', make_timestamp(created_ms * 1000)) AS raised,
    CASE WHEN resolution IS NOT NULL AND updated_ms IS NOT NULL
      THEN date_trunc('week', make_timestamp(greatest(created_ms, updated_ms) * 1000))
    END AS resolved
  FROM latest JOIN dates USING (seq) WHERE created_ms IS NOT NULL
), weeks AS (
  SELECT project, unnest(generate_series(
    min(raised), greatest(max(raised), max(resolved)), INTERVAL 7 DAY)) AS week
  FROM lives GROUP BY project
)
SELECT project, week::DATE AS week_start, count(*) FILTER (raised = week) AS n_created,
  count(*) FILTER (resolved = week) AS n_resolved,
  count(*) FILTER (raised <= week) - count(*) FILTER (resolved <= week) AS n_unresolved
FROM weeks JOIN lives USING (project)
GROUP BY project, week
