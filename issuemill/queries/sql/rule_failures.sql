SELECT project, row_no, col_no, rule_no, CASE
    WHEN test_name NOT IN ('equals', 'contains', 'longer_than', 'number_above') THEN 'unknown_test'
    WHEN operand IS NULL OR test_name IN ('longer_than', 'number_above') AND number IS NULL
      THEN 'bad_operand'
    WHEN test_name = 'number_above' AND NOT regexp_full_match(cell, '-?[0-9]{1,18}(\.[0-9]{1,18})?')
      THEN 'not_a_number'
  END AS reason
FROM covered_cells
WHERE reason IS NOT NULL
