-- Pearson r per side and ordered column pair over rows with both values.
WITH s AS (SELECT pair_id, 'left' AS side, left_dataset AS dataset FROM compare_requests
           UNION ALL SELECT pair_id, 'right', right_dataset FROM compare_requests),
c AS (SELECT * FROM (VALUES ('age', 'age'), ('age', 'monthly_income'), ('monthly_income', 'age'),
                            ('monthly_income', 'monthly_income')) t(col_a, col_b)),
v AS (SELECT s.pair_id, s.side, c.col_a, c.col_b,
             CASE WHEN c.col_a = 'age' THEN CAST(p.age AS DOUBLE) ELSE p.monthly_income END AS x,
             CASE WHEN c.col_b = 'age' THEN CAST(p.age AS DOUBLE) ELSE p.monthly_income END AS y
      FROM s CROSS JOIN c LEFT JOIN person_records p ON p.dataset = s.dataset),
m AS (SELECT pair_id, side, col_a, col_b, regr_sxy(y, x) AS sxy, regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy
      FROM v GROUP BY pair_id, side, col_a, col_b)
SELECT pair_id, side, col_a, col_b,
       CASE WHEN sxx * syy > 0 THEN sxy / sqrt(sxx * syy) END AS r
FROM m
