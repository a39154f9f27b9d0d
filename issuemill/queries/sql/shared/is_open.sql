-- Whether the row t, with a project and a status, is open.
CASE WHEN t.project IN (SELECT project FROM status_overrides)
  THEN EXISTS (FROM status_overrides o WHERE o.project = t.project AND o.status = t.status)
  ELSE coalesce(t.status IN ('New Bug', 'Investigate/Fix', 'In Test', 'Failed'), false)
END
