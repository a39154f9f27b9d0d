SELECT page_id, item_index, field_path, is_found, {{plain_text}} AS plain,
  if(is_found, plain, 'n/a') AS with_default, if(is_found, plain, '') AS with_empty_default
FROM (
  SELECT *, walked[-1] IS NOT NULL AS is_found, [w FOR w IN walked IF w IS NOT NULL][-1] AS v
  FROM (
    SELECT page_id, item_index, field_path, {{path_values}} AS walked
    FROM elements, unnest(['fields.assignee.displayName', 'fields.customfield_10405.value',
      'fields.customfield_13005.child.value', 'fields.customfield_12001', 'fields.nothing.here'])
      paths(field_path)))
