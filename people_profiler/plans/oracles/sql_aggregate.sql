SELECT dataset, category, count(*) AS n, count(DISTINCT occupation) AS n_occupations,
       CAST(sum(age) AS BIGINT) AS age_sum, avg(monthly_income) AS avg_income, min(age) AS min_age, max(age) AS max_age,
       quantile_cont(age, 0.5) AS median_age
FROM person_records WHERE category IS NOT NULL GROUP BY dataset, category HAVING count(*) >= 5
