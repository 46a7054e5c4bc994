-- Equal-width age bins per side: k = ceil(range / target), target the smaller
-- of the Sturges and Freedman-Diaconis widths (type 7 IQR); empty bins kept.
WITH s AS (SELECT pair_id, 'left' AS side, left_dataset AS dataset FROM compare_requests
           UNION ALL SELECT pair_id, 'right', right_dataset FROM compare_requests),
v AS (SELECT dataset, CAST(age AS DOUBLE) AS x FROM person_records WHERE age IS NOT NULL),
st AS (SELECT dataset, count(*) AS n, min(x) AS mn, max(x) AS mx,
              quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr FROM v GROUP BY dataset),
k AS (SELECT *, mx - mn AS rg,
             CASE WHEN mx - mn > 0 THEN CAST(ceil((mx - mn) / (CASE WHEN iqr > 0
                  THEN least((mx - mn) / (log2(n) + 1), 2 * iqr / pow(n, 1.0 / 3))
                  ELSE (mx - mn) / (log2(n) + 1) END)) AS INTEGER) ELSE 1 END AS k FROM st),
b AS (SELECT *, CASE WHEN rg > 0 THEN rg / k ELSE 1.0 END AS w,
             CASE WHEN rg > 0 THEN mn ELSE mn - 0.5 END AS origin FROM k),
c AS (SELECT v.dataset, least(CAST(floor((x - origin) / w) AS INTEGER), k - 1) AS bin_index, count(*) AS n
      FROM v JOIN b ON v.dataset = b.dataset GROUP BY ALL),
g AS (SELECT b.*, CAST(i AS INTEGER) AS bin_index FROM b, range(0, b.k) t(i))
SELECT s.pair_id AS pair_id, s.side AS side, g.bin_index AS bin_index, origin + g.bin_index * w AS bin_lo,
       origin + (g.bin_index + 1) * w AS bin_hi, coalesce(c.n, 0) AS n
FROM s JOIN g ON g.dataset = s.dataset
LEFT JOIN c ON c.dataset = g.dataset AND c.bin_index = g.bin_index
