SELECT project, section AS components,
  (row_number() OVER (PARTITION BY project, section
    ORDER BY priority_rank NULLS LAST, created_ms NULLS LAST, seq))::INTEGER AS place,
  issue_key, priority, summary, count(*) OVER (PARTITION BY project, section) AS section_size
FROM latest JOIN dates USING (seq) LEFT JOIN priorities USING (priority)
WHERE is_open
QUALIFY place <= 5
