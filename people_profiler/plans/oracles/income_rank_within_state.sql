WITH r AS (SELECT dataset, state, aadhaar_id, monthly_income FROM person_records
           WHERE state IS NOT NULL AND monthly_income IS NOT NULL)
SELECT dataset, state, aadhaar_id, monthly_income,
       CAST(rank() OVER (PARTITION BY dataset, state ORDER BY monthly_income DESC) AS INTEGER) AS rank,
       sum(monthly_income) OVER (PARTITION BY dataset, state) AS state_total,
       CASE WHEN sum(monthly_income) OVER (PARTITION BY dataset, state) <> 0
            THEN 100.0 * monthly_income / sum(monthly_income) OVER (PARTITION BY dataset, state) END AS share_pct
FROM r
