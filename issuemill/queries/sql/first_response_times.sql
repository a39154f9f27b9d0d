WITH waits AS (
  SELECT project, coalesce(priority, '') AS priority, (
    SELECT min(ms - created_ms) FROM embedded e JOIN instants ON text = e.updated
    WHERE e.seq = latest.seq AND ms >= created_ms AND author IS NOT NULL
      AND author IS DISTINCT FROM reporter) AS wait
  FROM latest JOIN dates USING (seq) WHERE created_ms IS NOT NULL
)
SELECT project, priority, count(*) AS n_issues, count(wait) AS n_answered,
  list(wait ORDER BY wait NULLS LAST)[ceil(0.5 * count(wait))::BIGINT] AS median_wait_ms,
  list(wait ORDER BY wait NULLS LAST)[ceil(0.9 * count(wait))::BIGINT] AS p90_wait_ms
FROM waits
GROUP BY project, priority
