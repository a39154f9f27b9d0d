SELECT issue_key AS from_key, to_key, count(*) AS n_mentions,
  to_key IN (SELECT issue_key FROM issues) AS is_known
FROM (SELECT issue_key, unnest(regexp_extract_all(text, '[A-Za-z0-9_-]+')) AS to_key FROM texts)
WHERE regexp_full_match(to_key, '[A-Z][A-Z0-9_]*-[0-9]+') AND to_key <> issue_key
GROUP BY issue_key, to_key
