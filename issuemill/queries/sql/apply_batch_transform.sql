SELECT seq, issue_key, CASE WHEN coalesce(fields.created, '') = '' THEN fields.created
    ELSE coalesce(dayname(try_strptime(fields.created[1:10], '%Y-%m-%d')), '<ERROR WRITING VALUE>')
  END AS weekday
FROM issues
