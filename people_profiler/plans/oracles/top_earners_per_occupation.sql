WITH r AS (SELECT dataset, occupation, aadhaar_id, first_name, monthly_income,
                  CAST(rank() OVER (PARTITION BY dataset, occupation ORDER BY monthly_income DESC) AS INTEGER) AS rank
           FROM person_records WHERE occupation IS NOT NULL AND monthly_income IS NOT NULL)
SELECT * FROM r WHERE rank <= 3
