SELECT issue_key, author, updated, body, min(fetched_at) AS first_seen_at,
  count(DISTINCT thread_id) AS n_reads
FROM read_comments r
WHERE coalesce(author, updated, body) IS NOT NULL AND NOT EXISTS (
  FROM embedded e
  WHERE e.issue_key = r.issue_key AND e.author IS NOT DISTINCT FROM r.author
    AND e.updated IS NOT DISTINCT FROM r.updated AND e.body IS NOT DISTINCT FROM r.body)
GROUP BY ALL
