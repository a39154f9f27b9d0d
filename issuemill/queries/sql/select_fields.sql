SELECT seq, project, issue_key, summary, priority FROM flat SEMI JOIN projects USING (project)
