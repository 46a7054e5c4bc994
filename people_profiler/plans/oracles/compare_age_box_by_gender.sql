-- Box statistics of age per gender and side, type 7 quartiles.
WITH s AS (SELECT pair_id, 'left' AS side, left_dataset AS dataset FROM compare_requests
           UNION ALL SELECT pair_id, 'right', right_dataset FROM compare_requests),
r AS (SELECT dataset, gender AS g, CAST(age AS DOUBLE) AS x FROM person_records
      WHERE gender IS NOT NULL AND age IS NOT NULL),
q AS (SELECT dataset, g, count(*) AS n, min(x) AS mn, max(x) AS mx, quantile_cont(x, 0.25) AS q1,
             quantile_cont(x, 0.5) AS q2, quantile_cont(x, 0.75) AS q3 FROM r GROUP BY dataset, g),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS uf FROM q),
wk AS (SELECT r.dataset, r.g, min(CASE WHEN x >= lf AND x <= uf THEN x END) AS wl,
              max(CASE WHEN x >= lf AND x <= uf THEN x END) AS wh,
              sum(CASE WHEN x < lf OR x > uf THEN 1 ELSE 0 END) AS n_out
       FROM r JOIN f ON r.dataset = f.dataset AND r.g = f.g GROUP BY r.dataset, r.g)
SELECT s.pair_id AS pair_id, s.side AS side, f.g AS gender, f.n AS n, mn AS min, q1, q2 AS median, q3,
       mx AS max, wl AS whisker_lo, wh AS whisker_hi, CAST(n_out AS BIGINT) AS n_outliers
FROM s JOIN f ON f.dataset = s.dataset JOIN wk ON wk.dataset = f.dataset AND wk.g = f.g
