-- The JSON value v as plain text.
CASE WHEN json_type(v) = 'DOUBLE'
    THEN rtrim(rtrim((v ->> '$')::DECIMAL(38, 12)::VARCHAR, '0'), '.')
  WHEN json_type(v) NOT IN ('NULL', 'OBJECT', 'ARRAY') THEN v ->> '$'
END
