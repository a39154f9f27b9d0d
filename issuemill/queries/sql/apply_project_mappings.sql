WITH reached AS (
  SELECT page_id, item_index, mapping_id, project, heading, transform_name,
    [w FOR w IN walked IF w IS NOT NULL][-1] AS last_value,
    if(walked[-1] IS NULL AND json_type(last_value) IN ('OBJECT', 'ARRAY'), NULL, last_value) AS v
  FROM (SELECT *, {{path_values}} AS walked FROM elements JOIN field_mappings USING (project))
  WHERE transform_name IS NULL
    OR transform_name IN ('date fix', 'name concat', 'latest comment', 'sprint name')
), parts AS (
  SELECT *, s[1] AS text, substr(s[2], strpos(s[2], 'name=') + 5) AS rest
  FROM (
    SELECT *, [if(json_type(v, p) = 'VARCHAR', v ->> p, NULL)
      FOR p IN ['$', '$[0]', '$[#-1].author.displayName', '$[#-1].updated', '$[#-1].body']] AS s
    FROM reached)
), outcomes AS (
  SELECT *, CASE
    WHEN json_type(v) = 'OBJECT' THEN '<ERROR WRITING VALUE>'
    WHEN transform_name = 'date fix' AND text <> ''
      THEN text[9:10] || '/' || text[6:7] || '/' || text[1:4] || ' ' || text[12:19]
    WHEN json_type(v) <> 'ARRAY' THEN {{plain_text}}
    WHEN transform_name = 'name concat' THEN list_aggregate(
      [n ->> '$' FOR n IN json_extract(v, '$[*].name') IF json_type(n) = 'VARCHAR'],
      'string_agg', ',')
    WHEN transform_name = 'sprint name'
      THEN if(contains(rest, ','), split_part(rest, ',', 1), left(rest, -1))
    WHEN transform_name = 'latest comment' THEN '[' || s[3] || ', ' || s[4][9:10] || '/'
      || s[4][6:7] || '/' || s[4][1:4] || ' ' || s[4][12:19] || '] ' || s[5]
  END AS outcome
  FROM parts
)
SELECT page_id, item_index, mapping_id, project, heading,
  CASE WHEN regexp_matches(outcome, '[\x00-\x08\x0B\x0C\x0E-\x1F]') THEN '<ERROR WRITING VALUE>'
    ELSE coalesce(outcome, '') END AS cell
FROM outcomes
