issue_key, summary, status, issue_type, sprint, bug_type, components, priority, assignee, reporter,
date_created, date_updated, resolution, description, environment, severity, latest_comment
