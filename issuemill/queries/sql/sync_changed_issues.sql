WITH asked AS (
  SELECT DISTINCT issue_key FROM ({{reconciled}}) WHERE verdict <> 'same'
), answered AS (
  SELECT issue_key, http_status,
    CASE WHEN http_status = 200 AND json_valid(body) THEN body END::JSON AS element
  FROM issue_responses SEMI JOIN asked USING (issue_key)
  QUALIFY row_number() OVER (PARTITION BY issue_key ORDER BY response_id DESC) = 1
), raw AS (
  SELECT issue_key, element, element ->> '$.fields.project.key' AS project,
    CASE WHEN json_type(element, '$.fields.summary') = 'VARCHAR'
      THEN element ->> '$.fields.summary' END AS summary
  FROM answered
  WHERE json_type(element, '$.key') = 'VARCHAR' AND (element ->> '$.key') = issue_key
    AND json_type(element, '$.fields.project.key') = 'VARCHAR'
), held AS (
  SELECT project, {{report_columns}} FROM last_versions WHERE NOT is_deleted
), outcomes AS (
  SELECT issue_key, CASE
      WHEN issue_key NOT IN (FROM asked) THEN 'not_asked'
      WHEN issue_key IN (SELECT issue_key FROM raw)
        THEN if(issue_key IN (SELECT issue_key FROM held), 'replaced', 'inserted')
      WHEN issue_key IN (SELECT issue_key FROM answered WHERE http_status = 404) THEN 'not_found'
      ELSE 'failed'
    END AS outcome
  FROM (FROM asked UNION SELECT issue_key FROM held)
), merged AS (
  SELECT project, {{flat_columns}} FROM ({{typed_fields}})
  UNION ALL
  FROM held SEMI JOIN (FROM outcomes WHERE outcome IN ('not_asked', 'failed')) USING (issue_key)
)
FROM outcomes LEFT JOIN merged USING (issue_key)
