SELECT page_id, fetch_id, project, start_at, n_copies,
  CASE WHEN http_status IS NULL THEN 'no_response'
    WHEN http_status <> 200 THEN 'http_error'
    WHEN document IS NULL THEN 'not_json'
    WHEN NOT is_good THEN 'not_a_page'
    WHEN page_id IN (SELECT page_id FROM standing) THEN 'standing'
    ELSE 'superseded'
  END AS verdict,
  n_issues, total,
  coalesce(is_good AND json_type(document, '$.maxResults') IN ('BIGINT', 'UBIGINT')
    AND try_cast(document ->> '$.maxResults' AS BIGINT) < max_results, false) AS is_capped
FROM answers
