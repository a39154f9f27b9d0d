SELECT seq, priority, issue_key, '' AS fix_version, summary FROM flat
