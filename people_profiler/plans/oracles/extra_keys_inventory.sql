WITH u AS (SELECT upload_id, owner_id, kind, uploaded_at,
                  CAST(owner_id AS VARCHAR) || '_' || lower(replace(table_name, ' ', '_')) AS topic FROM uploads),
fc AS (SELECT topic, upload_id AS first_create FROM (
         SELECT topic, upload_id, row_number() OVER (PARTITION BY topic ORDER BY uploaded_at, upload_id) AS rn
         FROM u WHERE kind = 'create') x WHERE rn = 1),
d AS (SELECT u.*, coalesce(u.kind <> 'create' OR u.upload_id = fc.first_create, false) AS accepted
      FROM u LEFT JOIN fc ON fc.topic = u.topic),
l AS (SELECT DISTINCT ON (upload_id, line_no) upload_id, line_no, value, received_at FROM upload_lines),
s AS (SELECT d.topic, d.upload_id, d.uploaded_at, l.line_no, l.value, l.received_at
      FROM l JOIN d ON d.upload_id = l.upload_id WHERE d.accepted),
rp AS (SELECT topic, row_number() OVER (PARTITION BY topic ORDER BY uploaded_at, upload_id, line_no) - 1 AS position,
              upload_id, line_no, value AS line, received_at FROM s),
k AS (SELECT *, CASE WHEN regexp_full_match(line, '\s*') THEN 'blank'
                     WHEN coalesce(try(json_valid(line)), false) = false THEN 'malformed'
                     WHEN json_type(line) = 'OBJECT' THEN 'object'
                     WHEN json_type(line) = 'ARRAY' THEN 'array' ELSE 'not_object' END AS kind FROM rp),
kv AS (SELECT topic, unnest(json_keys(line)) AS key_name, line FROM k WHERE kind = 'object'),
ty AS (SELECT topic, key_name, json_type(line, '$."' || key_name || '"') AS t FROM kv)
SELECT topic, key_name,
       CASE WHEN t = 'VARCHAR' THEN 'string' WHEN t = 'BOOLEAN' THEN 'boolean' WHEN t = 'NULL' THEN 'null'
            WHEN t = 'OBJECT' THEN 'object' WHEN t = 'ARRAY' THEN 'array' ELSE 'number' END AS value_type,
       count(*) AS n_lines,
       key_name IN ('aadhaar_id', 'first_name', 'second_name', 'gender', 'age', 'dob', 'occupation', 'monthly_income', 'category', 'father_name', 'mother_name', 'street', 'city', 'state', 'postalCode', 'phone') AS is_person_field
FROM ty GROUP BY ALL
