SELECT dataset, aadhaar_id, lower(gender) AS gender_lower, CAST(length(street) AS INTEGER) AS street_len,
       substring(dob, 1, 4) AS dob_head, TRY_CAST(substring(dob, 1, 4) AS INTEGER) AS dob_year,
       concat_ws('-', category, state) AS category_state,
       CASE WHEN postalCode IS NULL THEN NULL WHEN length(postalCode) >= 8 THEN substring(postalCode, 1, 8)
            ELSE lpad(postalCode, 8, '0') END AS postal_padded,
       replace(phone, '+91', '') AS phone_plain, abs(age - 40) AS age_gap,
       CAST(floor(monthly_income / 1000) AS BIGINT) AS income_thousands,
       sqrt(greatest(monthly_income, 0)) >= 100 AS income_ge_10k, nullif(occupation, '') AS occupation_or_null,
       2025 - TRY_CAST(substring(dob, 1, 4) AS INTEGER) AS years_since_dob_head
FROM person_records
