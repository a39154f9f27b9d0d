WITH placed AS (
  SELECT project, 1 + 3 * row_number() OVER (ORDER BY first_request_no) AS left_col FROM admitted
), counted AS (
  SELECT left_col, priority_rank, priority, count(seq) AS n
  FROM placed
  JOIN priorities ON true
  LEFT JOIN (FROM marked WHERE is_open) USING (project, priority)
  GROUP BY ALL
), cells(sheet_row, sheet_col, cell) AS (
  SELECT 1, 1, 'Contents'
  UNION ALL SELECT table_no + 2, 1, table_name FROM contents
  UNION ALL SELECT 2, left_col, project FROM placed
  UNION ALL SELECT 3, left_col, 'Priority' FROM placed
  UNION ALL SELECT 3, left_col + 1, 'Count' FROM placed
  UNION ALL SELECT 3 + priority_rank, left_col, priority FROM counted
  UNION ALL SELECT 3 + priority_rank, left_col + 1, n::VARCHAR FROM counted
)
SELECT sheet_row::BIGINT AS sheet_row, sheet_col::INTEGER AS sheet_col, cell FROM cells
