SELECT project,
  row_number() OVER (
    PARTITION BY project ORDER BY input_no, seq, fetch_id, start_at, item_index) AS row_no,
  input_no, issue_key, summary
FROM (SELECT *, 1 AS input_no FROM flat UNION ALL BY NAME SELECT *, 2 AS input_no FROM elements)
