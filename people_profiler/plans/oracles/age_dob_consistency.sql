-- Birth dates written as yyyy-mm-dd or dd/mm/yyyy, whole years to 2025-07-01.
WITH p AS (
  SELECT dataset, aadhaar_id, dob, age,
         CASE WHEN regexp_full_match(dob, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(dob, '%Y-%m-%d')
              WHEN regexp_full_match(dob, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(dob, '%d/%m/%Y') END AS t
  FROM person_records),
d AS (SELECT *, CAST(t AS DATE) AS dob_date FROM p),
i AS (SELECT *, CAST(2025 - year(dob_date)
              - CASE WHEN month(dob_date) > 7 OR (month(dob_date) = 7 AND day(dob_date) > 1) THEN 1 ELSE 0 END
              AS INTEGER) AS implied_age FROM d)
SELECT dataset, aadhaar_id, dob, age, dob_date, implied_age,
       CASE WHEN age IS NOT NULL AND implied_age IS NOT NULL THEN abs(age - implied_age) <= 1 END AS consistent
FROM i
