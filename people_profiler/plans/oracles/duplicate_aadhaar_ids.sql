WITH r AS (SELECT * FROM person_records WHERE aadhaar_id IS NOT NULL),
c AS (SELECT dataset, aadhaar_id, count(*) AS n_rows FROM r GROUP BY dataset, aadhaar_id HAVING count(*) >= 2),
d AS (SELECT dataset, aadhaar_id, count(*) AS n_distinct_rows FROM (SELECT DISTINCT * FROM r) x
      GROUP BY dataset, aadhaar_id),
nm AS (SELECT dataset, aadhaar_id, count(*) AS n_names
       FROM (SELECT DISTINCT dataset, aadhaar_id, first_name, second_name FROM r) y GROUP BY dataset, aadhaar_id)
SELECT c.dataset AS dataset, c.aadhaar_id AS aadhaar_id, c.n_rows AS n_rows, d.n_distinct_rows AS n_distinct_rows,
       nm.n_names AS n_names
FROM c JOIN d ON d.dataset = c.dataset AND d.aadhaar_id = c.aadhaar_id
JOIN nm ON nm.dataset = c.dataset AND nm.aadhaar_id = c.aadhaar_id
