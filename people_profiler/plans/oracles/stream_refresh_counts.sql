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
fx AS (SELECT topic, position, upload_id, line_no, received_at, line, kind,
       CASE WHEN kind = 'object' THEN json_extract_string(line, '$.aadhaar_id') END AS aadhaar_id,
       CASE WHEN kind = 'object' THEN json_extract_string(line, '$.first_name') END AS first_name,
       CASE WHEN kind = 'object' THEN json_extract_string(line, '$.second_name') END AS second_name,
       CASE WHEN kind = 'object' THEN json_extract_string(line, '$.gender') END AS gender,
       CASE WHEN kind = 'object' THEN json_extract_string(line, '$.age') END AS age,
       CASE WHEN kind = 'object' THEN json_extract_string(line, '$.dob') END AS dob,
       CASE WHEN kind = 'object' THEN json_extract_string(line, '$.occupation') END AS occupation,
       CASE WHEN kind = 'object' THEN json_extract_string(line, '$.monthly_income') END AS monthly_income,
       CASE WHEN kind = 'object' THEN json_extract_string(line, '$.category') END AS category,
       CASE WHEN kind = 'object' THEN json_extract_string(line, '$.father_name') END AS father_name,
       CASE WHEN kind = 'object' THEN json_extract_string(line, '$.mother_name') END AS mother_name,
       CASE WHEN kind = 'object' THEN json_extract_string(line, '$.street') END AS street,
       CASE WHEN kind = 'object' THEN json_extract_string(line, '$.city') END AS city,
       CASE WHEN kind = 'object' THEN json_extract_string(line, '$.state') END AS state,
       CASE WHEN kind = 'object' THEN json_extract_string(line, '$.postalCode') END AS postalCode,
       CASE WHEN kind = 'object' THEN json_extract_string(line, '$.phone') END AS phone
  FROM k)
, tp AS (SELECT topic, aadhaar_id,
       first_name,
       second_name,
       gender,
       CASE WHEN regexp_full_match(regexp_replace(age, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(age, '^\s+|\s+$', '', 'g') AS BIGINT) END AS age,
       dob,
       occupation,
       CASE WHEN regexp_full_match(regexp_replace(monthly_income, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(monthly_income, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS monthly_income,
       category,
       father_name,
       mother_name,
       street,
       city,
       state,
       postalCode,
       phone
FROM fx)
SELECT topic, gender, category, occupation, state,
       CASE WHEN age > 0 AND age <= 100 THEN CAST(ceil(age / 20.0) AS INTEGER) - 1 END AS band_index, count(*) AS n
FROM tp GROUP BY ALL
