WITH RECURSIVE reached AS (
  SELECT project, NULL::VARCHAR AS source_field, 'fields' AS field_path,
    json_extract(element, '$.fields') AS v
  FROM elements
  UNION ALL
  SELECT project, coalesce(source_field, name), field_path || '.' || name, member
  FROM (
    SELECT *, unnest(json_keys(v)) AS name, unnest(json_extract(v, '$.*')) AS member
    FROM reached WHERE json_type(v) = 'OBJECT')
  WHERE name <> '' AND NOT contains(name, '.')
),
votes AS (
  SELECT *,
    CASE WHEN json_type(v) = 'VARCHAR'
        AND regexp_matches(v ->> '$', '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d') THEN 'date fix'
      WHEN json_type(v, '$[0].body') = 'VARCHAR' THEN 'latest comment'
      WHEN json_type(v, '$[0].name') = 'VARCHAR' THEN 'name concat'
      WHEN json_type(v, '$[0]') = 'VARCHAR' AND contains(v ->> '$[0]', 'name=') THEN 'sprint name'
    END AS transform_name
  FROM reached WHERE source_field IS NOT NULL
),
best AS (
  SELECT project, source_field, field_path, transform_name, count(*) AS n_issues
  FROM votes ANTI JOIN field_mappings m USING (project, source_field)
  WHERE transform_name IS NOT NULL
    OR (json_type(v) NOT IN ('OBJECT', 'ARRAY', 'NULL') AND (v ->> '$') <> '')
  GROUP BY project, source_field, field_path, transform_name
  QUALIFY 1 = row_number() OVER (
    PARTITION BY project, source_field
    ORDER BY regexp_matches(field_path, '\.(name|displayName|value)$')
        OR coalesce(transform_name <> 'date fix', false) DESC,
      count(*) DESC, field_path, transform_name NULLS FIRST)
)
SELECT (SELECT coalesce(max(mapping_id), 0) FROM field_mappings)
    + row_number() OVER (ORDER BY project, source_field) AS mapping_id,
  project, field_path AS heading, source_field, field_path, transform_name, n_issues
FROM best
