WITH RECURSIVE links AS (
  FROM (SELECT issue_key AS a, unnest(regexp_extract_all(text, '[A-Za-z0-9_-]+')) AS b FROM texts)
  WHERE b IN (SELECT issue_key FROM issues)
), reached(issue_key, origin) AS (
  SELECT issue_key, issue_key FROM issues
  UNION
  SELECT b, origin FROM reached JOIN (FROM links UNION SELECT b, a FROM links) ON a = issue_key
  WHERE origin < b
)
SELECT issue_key, cluster_key, count(*) OVER whole AS cluster_size,
  count(DISTINCT project) OVER whole AS n_projects
FROM (SELECT issue_key, min(origin) AS cluster_key FROM reached GROUP BY issue_key)
JOIN latest USING (issue_key)
WINDOW whole AS (PARTITION BY cluster_key)
