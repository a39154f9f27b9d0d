SELECT seq, project, issue_key, status FROM marked WHERE is_open
