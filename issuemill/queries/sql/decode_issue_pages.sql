SELECT page_id, item_index, fetch_id, project, issue_offset, issue_key, summary,
  fields.status.name AS status, fields.created AS created,
  len(fields.components)::INTEGER AS n_components,
  len(fields.comment.comments)::INTEGER AS n_comments
FROM typed_elements
