SELECT kind, project, count(*) AS n_rows,
  first(issue_key ORDER BY sheet_row) AS first_key, last(issue_key ORDER BY sheet_row) AS last_key,
  sum(list_sum([length(c) FOR c IN cells]))::BIGINT AS n_chars,
  sum(len([c FOR c IN cells IF c = '']))::BIGINT AS n_blank,
  sum(len([c FOR c IN cells IF c = '<ERROR WRITING VALUE>']))::BIGINT AS n_unwritable
FROM (SELECT *, [{{report_columns}}] AS cells FROM listed)
GROUP BY ALL
