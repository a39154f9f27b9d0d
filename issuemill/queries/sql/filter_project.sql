SELECT * EXCLUDE (fields) FROM flat WHERE project = 'ALPHA'
