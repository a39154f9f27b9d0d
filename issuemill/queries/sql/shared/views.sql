WITH
priorities(priority_rank, priority) AS (
  VALUES (1, 'P1 V. High'), (2, 'P2 High'), (3, 'P3 Medium'), (4, 'P4 Low'), (5, 'P5 V. Low')
),
admitted AS (
  SELECT project, project_name, min(request_no) AS first_request_no,
    ' ' || project || ' - ' || project_name || ' Count:' AS title_middle
  FROM report_requests JOIN projects USING (project)
  GROUP BY project, project_name
),

-- Stored issues: flat, with their open flag, and as display cells.
flat AS (SELECT seq, project, fields, {{flat_columns}} FROM issues),
marked AS (SELECT *, coalesce(components, '') AS section, {{is_open}} AS is_open FROM flat t),
latest AS (FROM marked QUALIFY seq = max(seq) OVER (PARTITION BY issue_key)),
shown AS (
  SELECT seq, project, section, is_open,
    CASE WHEN regexp_matches(
        COLUMNS(* EXCLUDE (seq, project, fields, section, is_open)), '[\x00-\x08\x0B\x0C\x0E-\x1F]')
      THEN '<ERROR WRITING VALUE>'
      ELSE coalesce(COLUMNS(* EXCLUDE (seq, project, fields, section, is_open)), '')
    END
  FROM marked
),

-- The report's tables.
all_listing AS (
  SELECT *, row_number() OVER (PARTITION BY project ORDER BY seq) AS row_no,
    'All ' || project || ' Bugs' || title_middle || count(*) OVER (PARTITION BY project)
      || ' [01/02/2024 (09:30:00)]' AS title
  FROM shown JOIN admitted USING (project)
),
open_listing AS (
  SELECT *, row_number() OVER (PARTITION BY project ORDER BY seq) AS row_no,
    'Open ' || project || ' Bugs' || title_middle || count(*) OVER (PARTITION BY project)
      || ' [01/02/2024 (09:30:00)]' AS title
  FROM shown JOIN admitted USING (project)
  WHERE is_open
),
sections AS (
  SELECT project, section, count(*) AS n_issues, row_number() OVER in_order AS section_no,
    (sum(count(*) + 3) OVER in_order - count(*))::BIGINT AS start_row,
    'Open ' || project || ' Bugs by Item' || title_middle || count(*)
      || ' [01/02/2024 (09:30:00)]' AS section_title
  FROM open_listing
  GROUP BY project, title_middle, section
  WINDOW in_order AS (PARTITION BY project ORDER BY section)
),
item_listing AS (
  SELECT * EXCLUDE (row_no, title), section_title AS title, row_number() OVER in_order AS row_no,
    start_row + 1 + row_number() OVER in_order AS sheet_row
  FROM open_listing JOIN sections USING (project, section)
  WINDOW in_order AS (PARTITION BY project, section ORDER BY seq)
),
listed AS (
  SELECT *, 'all' AS kind, row_no + 4 AS sheet_row FROM all_listing
  UNION ALL BY NAME SELECT *, 'open' AS kind, row_no + 4 AS sheet_row FROM open_listing
  UNION ALL BY NAME SELECT *, 'by_item' AS kind FROM item_listing
),
contents AS (
  SELECT row_number() OVER (ORDER BY first_request_no, kind_no) AS table_no, project, kind,
    opening || project || closing AS table_name, count(seq) AS n_rows
  FROM admitted
  JOIN (VALUES (1, 'all', 'All ', ' Bugs'), (2, 'open', 'Open ', ' Bugs'),
    (3, 'by_item', 'Open ', ' Bugs by Item')) kinds(kind_no, kind, opening, closing) ON true
  LEFT JOIN (SELECT project, kind, seq FROM listed) USING (project, kind)
  GROUP BY first_request_no, kind_no, project, kind, opening, closing
  HAVING kind <> 'by_item' OR count(seq) > 0
),
covered_cells AS (
  SELECT * REPLACE (col_no::INTEGER AS col_no)
  FROM (
    SELECT project, row_no, issue_key, unnest([{{report_columns}}]) AS cell,
      unnest(generate_series(1, 17)) AS col_no
    FROM all_listing)
  JOIN (
    SELECT *, CASE WHEN regexp_full_match(operand, '-?[0-9]{1,18}(\.[0-9]{1,18})?')
      THEN try_cast(operand AS DECIMAL(36, 18)) END AS number
    FROM cell_rules)
  ON col_no >= coalesce(first_col, 1) AND col_no <= coalesce(last_col, 17)
  WHERE row_no >= coalesce(first_row, 1) AND row_no <= coalesce(last_row, row_no)
),
rule_hits AS (
  SELECT project, row_no, col_no, rule_no, issue_key
  FROM covered_cells
  WHERE CASE test_name
    WHEN 'equals' THEN cell = operand
    WHEN 'contains' THEN contains(cell, operand)
    WHEN 'longer_than' THEN length(cell) > number
    WHEN 'number_above' THEN regexp_full_match(cell, '-?[0-9]{1,18}(\.[0-9]{1,18})?')
      AND try_cast(cell AS DECIMAL(36, 18)) > number
  END
),

-- Comments, and the instant of every valid date text in milliseconds.
embedded AS (
  SELECT seq, issue_key, comment_no::INTEGER AS comment_no, c.author.displayName AS author,
    c.body AS body, c.updated AS updated
  FROM (
    SELECT seq, issue_key, unnest(fields.comment.comments) AS c,
      generate_subscripts(fields.comment.comments, 1) AS comment_no
    FROM issues)
),
newest_reads AS (
  FROM current_threads
  QUALIFY row_number() OVER (PARTITION BY issue_key ORDER BY fetched_at DESC, thread_id DESC) = 1
),
read_comments AS (
  SELECT thread_id, issue_key, fetched_at, comment_no::INTEGER AS comment_no,
    c.author.displayName AS author, c.body AS body, c.updated AS updated
  FROM (
    SELECT *, unnest(comments) AS c, generate_subscripts(comments, 1) AS comment_no
    FROM current_threads)
),
instants AS (
  SELECT text, epoch_ms(local_time) - if(text[24] = '-', -60000, 60000) * minutes AS ms
  FROM (
    SELECT text, try_strptime(text[1:23], '%Y-%m-%dT%H:%M:%S.%g') AS local_time,
      try_cast(text[25:26] AS INTEGER) * 60 + try_cast(text[27:28] AS INTEGER) AS minutes
    FROM (
      SELECT fields.created AS text FROM issues
      UNION SELECT fields.updated FROM issues
      UNION SELECT updated FROM embedded)
    WHERE regexp_full_match(text, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}[+-]\d\d[0-5]\d'))
  WHERE year(local_time) BETWEEN 1900 AND 2099 AND minutes <= 18 * 60
),
dates AS (
  SELECT seq, c.ms AS created_ms, u.ms AS updated_ms,
    epoch_ms(TIMESTAMP '2024-02-01 09:30:00') AS run_ms
  FROM issues
  LEFT JOIN instants c ON c.text = fields.created
  LEFT JOIN instants u ON u.text = fields.updated
),
texts AS (
  SELECT issue_key, description AS text FROM latest
  UNION ALL SELECT issue_key, body FROM embedded WHERE seq IN (SELECT seq FROM latest)
),

-- Versions of issues, numbered per key.
versions AS (
  SELECT *, {{is_open}} AS is_open,
    row_number() OVER (
      PARTITION BY issue_key ORDER BY changed_at NULLS FIRST, update_id) AS version_no
  FROM (
    SELECT update_id, project, changed_at, is_deleted, {{flat_columns}}
    FROM (
      SELECT DISTINCT update_id, project, issue_key, changed_at, is_deleted,
        CASE WHEN NOT is_deleted THEN fields END AS fields
      FROM issue_updates
      UNION ALL SELECT NULL, project, issue_key, NULL, false, fields FROM latest)) t
),
last_versions AS (FROM versions QUALIFY version_no = max(version_no) OVER (PARTITION BY issue_key)),

-- Search answers and their elements.
answers AS (
  SELECT *, coalesce(http_status = 200 AND json_type(document, '$.issues') = 'ARRAY'
      AND json_type(document, '$.total') IN ('BIGINT', 'UBIGINT'), false) AS is_good,
    CASE WHEN is_good THEN try_cast(document ->> '$.total' AS BIGINT) END AS total,
    CASE WHEN is_good THEN json_array_length(document, '$.issues')::BIGINT END AS n_issues
  FROM (
    SELECT *, count(*) AS n_copies, CASE WHEN json_valid(body) THEN body END::JSON AS document
    FROM search_pages GROUP BY ALL)
),
standing AS (
  FROM answers WHERE is_good
  QUALIFY page_id = max(page_id) OVER (PARTITION BY fetch_id, project, start_at)
),
good_elements AS (
  SELECT * REPLACE (item_index::INTEGER AS item_index), start_at + item_index AS issue_offset,
    CASE WHEN json_type(element, '$.key') = 'VARCHAR' THEN element ->> '$.key' END AS issue_key,
    CASE WHEN json_type(element, '$.fields.summary') = 'VARCHAR'
      THEN element ->> '$.fields.summary' END AS summary
  FROM (
    SELECT page_id, fetch_id, project, start_at, fetched_at, unnest(range(n_issues)) AS item_index,
      unnest(json_extract(document, '$.issues[*]')) AS element
    FROM answers WHERE is_good)
),
elements AS (FROM good_elements WHERE page_id IN (SELECT page_id FROM standing)),
fetches AS (
  SELECT fetch_id, project, max(total) AS total, sum(n_issues)::BIGINT AS n_issues,
    CASE WHEN min(total) <> max(total) THEN 'total_changed'
      WHEN bool_or(start_at < due) OR arg_max(start_at + n_issues, start_at) > max(total)
        THEN 'overlap'
      WHEN bool_or(start_at > due) OR arg_max(start_at + n_issues, start_at) < max(total) THEN 'gap'
      ELSE 'complete'
    END AS verdict
  FROM (
    SELECT *, lag(start_at + n_issues, 1, 0) OVER (
      PARTITION BY fetch_id, project ORDER BY start_at) AS due
    FROM standing)
  GROUP BY fetch_id, project
),
complete_fetches AS (SELECT fetch_id, project FROM fetches WHERE verdict = 'complete'),
typed_elements AS (WITH raw AS (FROM elements) {{typed_fields}}),
fetched AS (
  SELECT fetch_id, project, issue_offset, {{flat_columns}}
  FROM typed_elements SEMI JOIN complete_fetches USING (fetch_id, project)
)
