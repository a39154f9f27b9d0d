SELECT seq, project, project_name, issue_key FROM issues JOIN projects USING (project)
