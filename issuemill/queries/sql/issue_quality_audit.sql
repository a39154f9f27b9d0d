WITH last_comments AS (
  SELECT seq, author IS NULL OR updated IS NULL OR body IS NULL AS is_blank,
    ms < max(ms) OVER (PARTITION BY seq) AS is_outdated
  FROM embedded LEFT JOIN instants ON text = updated
  QUALIFY comment_no = max(comment_no) OVER (PARTITION BY seq)
)
FROM (
  SELECT seq, unnest([
    CASE WHEN seq < max(seq) OVER (PARTITION BY issue_key) THEN 'superseded' END,
    CASE WHEN fields IS NULL THEN 'no_fields' END,
    CASE WHEN fields IS NOT NULL AND created_ms IS NULL THEN 'bad_created' END,
    CASE WHEN fields IS NOT NULL AND updated_ms IS NULL THEN 'bad_updated' END,
    CASE WHEN updated_ms < created_ms THEN 'updated_before_created' END,
    CASE WHEN is_open AND resolution IS NOT NULL THEN 'open_but_resolved' END,
    CASE WHEN regexp_matches(concat(summary, description), '[\x00-\x08\x0B\x0C\x0E-\x1F]')
      THEN 'unwritable_text' END,
    CASE WHEN len(fields.customfield_10003) > 0
      AND contains(fields.customfield_10003[1], 'name=') IS NOT true THEN 'nameless_sprint' END,
    CASE WHEN is_blank THEN 'blank_latest_comment' END,
    CASE WHEN is_outdated THEN 'last_comment_not_newest' END]) AS problem, project, issue_key
  FROM marked JOIN dates USING (seq) LEFT JOIN last_comments USING (seq))
WHERE problem IS NOT NULL
