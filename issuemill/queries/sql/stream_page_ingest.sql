SELECT issue_key, project, page_id, summary,
  if(json_type(element, '$.fields.updated') = 'VARCHAR', element ->> '$.fields.updated', NULL)
    AS updated,
  count(*) OVER (PARTITION BY issue_key) AS n_seen
FROM good_elements
WHERE issue_key IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY issue_key ORDER BY fetched_at DESC, page_id DESC, item_index DESC) = 1
