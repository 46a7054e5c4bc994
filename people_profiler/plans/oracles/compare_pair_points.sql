WITH s AS (SELECT pair_id, 'left' AS side, left_dataset AS dataset FROM compare_requests
           UNION ALL SELECT pair_id, 'right', right_dataset FROM compare_requests),
r AS (SELECT s.pair_id, s.side, CAST(p.age AS DOUBLE) AS a, p.monthly_income AS m
      FROM s JOIN person_records p ON p.dataset = s.dataset
      WHERE p.age IS NOT NULL AND p.monthly_income IS NOT NULL)
SELECT pair_id, side, 'age' AS x_col, 'monthly_income' AS y_col, a AS x, m AS y, count(*) AS n
FROM r GROUP BY pair_id, side, a, m
UNION ALL
SELECT pair_id, side, 'monthly_income', 'age', m, a, count(*) FROM r GROUP BY pair_id, side, a, m
