-- The element, then the JSON value after each segment of field_path; null once it is broken.
[element] || [
  json_extract(element, '/' || array_to_string(string_split(field_path, '.')[1:n], '/'))
  FOR n IN generate_series(1, len(string_split(field_path, '.')))]
