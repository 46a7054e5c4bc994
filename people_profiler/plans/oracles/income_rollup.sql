SELECT CASE grouping(dataset, state, category) WHEN 0 THEN 'dataset_state_category' WHEN 1 THEN 'dataset_state'
            WHEN 3 THEN 'dataset' ELSE 'all' END AS level,
       dataset, state, category, count(*) AS n, sum(monthly_income) AS income_sum,
       sum(monthly_income) / count(*) AS income_avg
FROM person_records WHERE monthly_income IS NOT NULL
GROUP BY ROLLUP (dataset, state, category)
