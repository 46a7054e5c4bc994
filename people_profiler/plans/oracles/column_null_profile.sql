-- Per dataset and person column: rows, NULLs, empty strings, distinct values
-- and text lengths in code points (none for the two numeric columns).
WITH cells AS (
  SELECT dataset, 'aadhaar_id' AS column_name, aadhaar_id AS v, true AS is_text FROM person_records
  UNION ALL SELECT dataset, 'first_name', first_name, true FROM person_records
  UNION ALL SELECT dataset, 'second_name', second_name, true FROM person_records
  UNION ALL SELECT dataset, 'gender', gender, true FROM person_records
  UNION ALL SELECT dataset, 'age', CAST(age AS VARCHAR), false FROM person_records
  UNION ALL SELECT dataset, 'dob', dob, true FROM person_records
  UNION ALL SELECT dataset, 'occupation', occupation, true FROM person_records
  UNION ALL SELECT dataset, 'monthly_income', CAST(monthly_income AS VARCHAR), false FROM person_records
  UNION ALL SELECT dataset, 'category', category, true FROM person_records
  UNION ALL SELECT dataset, 'father_name', father_name, true FROM person_records
  UNION ALL SELECT dataset, 'mother_name', mother_name, true FROM person_records
  UNION ALL SELECT dataset, 'street', street, true FROM person_records
  UNION ALL SELECT dataset, 'city', city, true FROM person_records
  UNION ALL SELECT dataset, 'state', state, true FROM person_records
  UNION ALL SELECT dataset, 'postalCode', postalCode, true FROM person_records
  UNION ALL SELECT dataset, 'phone', phone, true FROM person_records)
SELECT dataset, column_name, count(*) AS n_rows, count(*) - count(v) AS n_null,
       sum(CASE WHEN is_text AND v = '' THEN 1 ELSE 0 END)::BIGINT AS n_empty, count(DISTINCT v) AS n_distinct,
       CAST(min(CASE WHEN is_text THEN length(v) END) AS INTEGER) AS min_len,
       CAST(max(CASE WHEN is_text THEN length(v) END) AS INTEGER) AS max_len
FROM cells GROUP BY dataset, column_name
