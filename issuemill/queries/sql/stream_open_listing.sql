SELECT project, update_id, {{report_columns}}
FROM last_versions SEMI JOIN admitted USING (project)
WHERE is_open
