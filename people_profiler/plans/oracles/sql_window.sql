WITH per_age AS (SELECT dataset, age, count(*) AS n FROM person_records WHERE age IS NOT NULL GROUP BY ALL)
SELECT dataset, age, n,
       CAST(rank() OVER (PARTITION BY dataset ORDER BY n DESC) AS INTEGER) AS rank_by_n,
       lag(n) OVER (PARTITION BY dataset ORDER BY age) AS prev_n,
       lead(n) OVER (PARTITION BY dataset ORDER BY age) AS next_n,
       CAST(sum(n) OVER (PARTITION BY dataset ORDER BY age ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS BIGINT) AS n_last3,
       CAST(sum(n) OVER (PARTITION BY dataset ORDER BY age RANGE BETWEEN 5 PRECEDING AND CURRENT ROW) AS BIGINT) AS n_5years
FROM per_age
