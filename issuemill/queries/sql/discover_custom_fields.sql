WITH members AS (
  SELECT *,
    CASE json_type(v) WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
      WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' WHEN 'NULL' THEN NULL ELSE 'number'
    END AS kind,
    CASE WHEN json_type(v) = 'VARCHAR' THEN v ->> '$'
      WHEN json_type(v, '$.value') = 'VARCHAR' THEN v ->> '$.value'
    END AS text
  FROM (
    SELECT project, unnest(json_keys(element, '$.fields')) AS field_name,
      unnest(json_extract(element, '$.fields.*')) AS v
    FROM elements)
)
SELECT project, field_name,
  (SELECT count(*) FROM elements e WHERE e.project = m.project) AS n_issues,
  count(*) AS n_present, count(*) - count(kind) AS n_null,
  coalesce(string_agg(DISTINCT kind, ',' ORDER BY kind), '') AS json_types,
  first(text ORDER BY uses DESC, text) AS top_value,
  EXISTS (
    FROM field_mappings f WHERE f.project = m.project AND f.source_field = m.field_name
  ) AS is_mapped
FROM (SELECT *, count(text) OVER (PARTITION BY project, field_name, text) AS uses FROM members) m
GROUP BY project, field_name
