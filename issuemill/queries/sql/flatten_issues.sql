SELECT * EXCLUDE (fields) FROM flat
