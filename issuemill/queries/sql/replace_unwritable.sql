SELECT seq, summary, description,
  if(fields.assignee IS NULL, '', '<ERROR WRITING VALUE>') AS assignee_record
FROM shown JOIN issues USING (seq)
