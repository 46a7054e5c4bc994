-- Age KDE per side (Scott bandwidth) on 200 points over [min, max], scaled
-- by n and the side's histogram bin width.
WITH s AS (SELECT pair_id, 'left' AS side, left_dataset AS dataset FROM compare_requests
           UNION ALL SELECT pair_id, 'right', right_dataset FROM compare_requests),
v AS (SELECT dataset, CAST(age AS DOUBLE) AS x FROM person_records WHERE age IS NOT NULL),
st AS (SELECT dataset, count(*) AS n, min(x) AS mn, max(x) AS mx, stddev_samp(x) AS sd,
              quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr FROM v GROUP BY dataset),
k AS (SELECT *, CASE WHEN mx - mn > 0 THEN CAST(ceil((mx - mn) / (CASE WHEN iqr > 0
                  THEN least((mx - mn) / (log2(n) + 1), 2 * iqr / pow(n, 1.0 / 3))
                  ELSE (mx - mn) / (log2(n) + 1) END)) AS INTEGER) ELSE 1 END AS k FROM st),
p AS (SELECT *, CASE WHEN mx - mn > 0 THEN (mx - mn) / k ELSE 1.0 END AS w, sd * pow(n, -0.2) AS h
      FROM k WHERE n >= 2 AND sd > 0),
grid AS (SELECT p.*, j, mn + j * (mx - mn) / 199.0 AS gx FROM p CROSS JOIN range(200) t(j)),
d AS (SELECT grid.dataset, j, gx, max(n) AS n, max(w) AS w,
             sum(exp(-0.5 * ((gx - v.x) / h) * ((gx - v.x) / h)) / sqrt(2 * pi()) / (n * h)) AS density
      FROM grid JOIN v ON v.dataset = grid.dataset GROUP BY grid.dataset, j, gx)
SELECT s.pair_id AS pair_id, s.side AS side, CAST(j AS INTEGER) AS grid_index, gx AS x, density,
       density * n * w AS scaled_count
FROM s JOIN d ON d.dataset = s.dataset
