WITH sightings AS (
  SELECT mapping_id, bool_or(({{path_values}})[-1] IS NOT NULL) AS was_found
  FROM elements JOIN field_mappings USING (project)
  GROUP BY mapping_id
), judged AS (
  SELECT *, string_split(field_path, '.') AS segments,
    field_path = 'key'
      OR (segments[1] = 'fields' AND len(segments) > 1 AND NOT list_contains(segments, ''))
      AS is_sound
  FROM field_mappings LEFT JOIN sightings USING (mapping_id)
)
FROM (
  SELECT mapping_id, unnest([
    CASE WHEN replace(heading, ' ', '') = '' THEN 'blank_heading' END,
    CASE WHEN mapping_id > min(mapping_id) OVER (PARTITION BY project, lower(heading))
      THEN 'repeated_heading' END,
    CASE WHEN lower(heading) IN ('project', 'seq') THEN 'reserved_heading' END,
    CASE WHEN transform_name NOT IN ('date fix', 'name concat', 'latest comment', 'sprint name')
      THEN 'unknown_transform' END,
    CASE WHEN NOT is_sound THEN 'bad_path' END,
    CASE WHEN is_sound
      AND NOT list_contains(list(source_field) OVER (PARTITION BY project), segments[2])
      THEN 'not_fetched' END,
    CASE WHEN is_sound AND NOT was_found THEN 'never_found' END]) AS problem, project, heading
  FROM judged)
WHERE problem IS NOT NULL
