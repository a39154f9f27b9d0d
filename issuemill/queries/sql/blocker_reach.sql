WITH RECURSIVE blocks AS (
  SELECT DISTINCT regexp_extract(rest, '^[A-Za-z0-9_-]+') AS blocker, issue_key AS blocked
  FROM (SELECT issue_key, unnest(string_split(text, 'Blocked by ')[2:]) AS rest FROM texts)
  WHERE blocker IN (SELECT issue_key FROM issues) AND blocker NOT IN ('', issue_key)
), reach(blocker, blocked, n_steps) USING KEY (blocker, blocked) AS (
  SELECT blocker, blocked, 1::BIGINT FROM blocks
  UNION ALL
  SELECT DISTINCT r.blocker, b.blocked, r.n_steps + 1
  FROM reach r
  JOIN blocks b ON b.blocker = r.blocked AND b.blocked <> r.blocker
  ANTI JOIN recurring.reach known ON known.blocker = r.blocker AND known.blocked = b.blocked
)
SELECT own.issue_key, own.project, count(*) FILTER (n_steps = 1) AS n_direct, count(*) AS n_reached,
  count(*) FILTER (other.is_open) AS n_open_reached, max(n_steps) AS max_steps
FROM reach JOIN latest own ON own.issue_key = blocker JOIN latest other ON other.issue_key = blocked
GROUP BY ALL
