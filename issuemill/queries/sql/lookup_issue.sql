SELECT lookup_id, seq, project, {{report_columns}}
FROM issue_lookups JOIN flat USING (issue_key) SEMI JOIN projects USING (project)
QUALIFY seq = max(seq) OVER (PARTITION BY lookup_id)
