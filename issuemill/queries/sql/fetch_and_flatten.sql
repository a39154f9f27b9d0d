FROM fetched SEMI JOIN projects USING (project)
