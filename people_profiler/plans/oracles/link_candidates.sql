-- Left and right rows with equal dob, equal trimmed lower-cased surname and
-- ages at most one apart; repeated rows multiply.
WITH p AS (SELECT dataset, aadhaar_id, dob, lower(regexp_replace(second_name, '^\s+|\s+$', '', 'g')) AS sn, age
           FROM person_records
           WHERE aadhaar_id IS NOT NULL AND dob IS NOT NULL AND dob <> '' AND second_name IS NOT NULL
             AND age IS NOT NULL)
SELECT r.pair_id AS pair_id, a.aadhaar_id AS left_id, b.aadhaar_id AS right_id, count(*) AS n
FROM compare_requests r
JOIN p a ON a.dataset = r.left_dataset
JOIN p b ON b.dataset = r.right_dataset AND b.dob = a.dob AND b.sn = a.sn AND abs(a.age - b.age) <= 1
GROUP BY r.pair_id, a.aadhaar_id, b.aadhaar_id
