SELECT filter_no, seq, project, issue_key, priority, components
FROM flat JOIN (VALUES (1), (2), (3), (4)) filters(filter_no) ON CASE filter_no
  WHEN 1 THEN project = 'ALPHA'
  WHEN 2 THEN components = 'API,UI'
  WHEN 3 THEN project = 'BETA' AND priority = 'P1 V. High'
  WHEN 4 THEN priority IS NULL
END
