SELECT project, row_no, rule_name, heading, issue_key
FROM (
  SELECT *, lag(components) OVER in_order AS above, lead(severity) OVER in_order AS below
  FROM open_listing WINDOW in_order AS (PARTITION BY project ORDER BY row_no))
JOIN (VALUES ('unowned_urgent', 'Assignee'), ('self_assigned', 'Assignee'),
  ('same_as_above', 'Components'), ('graver_than_next', 'Severity')) rules(rule_name, heading)
ON CASE rule_name
  WHEN 'unowned_urgent' THEN assignee = '' AND priority = 'P1 V. High'
  WHEN 'self_assigned' THEN assignee <> '' AND assignee = reporter
  WHEN 'same_as_above' THEN components <> '' AND components = above
  WHEN 'graver_than_next' THEN regexp_full_match(severity, 'S[0-9]')
    AND regexp_full_match(below, 'S[0-9]') AND severity < below
END
