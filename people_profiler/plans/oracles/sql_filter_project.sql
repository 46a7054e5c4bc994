SELECT dataset, aadhaar_id, CAST(length(first_name) AS INTEGER) AS first_name_len,
       CASE WHEN age IS NULL THEN 'unknown' WHEN age < 18 THEN 'minor' WHEN age BETWEEN 18 AND 59 THEN 'adult'
            ELSE 'senior' END AS age_group,
       CAST(floor(monthly_income) AS BIGINT) AS income_whole, monthly_income IS NULL AS income_missing
FROM person_records WHERE category IN ('A', 'B') AND state LIKE 'K%' AND dob IS NOT NULL
