WITH ids AS (SELECT DISTINCT dataset, aadhaar_id FROM person_records WHERE aadhaar_id IS NOT NULL),
cnt AS (SELECT dataset, count(*) AS n FROM ids GROUP BY dataset),
both_ AS (SELECT r.pair_id, count(*) AS n FROM compare_requests r
          JOIN ids a ON a.dataset = r.left_dataset
          JOIN ids b ON b.dataset = r.right_dataset AND b.aadhaar_id = a.aadhaar_id
          GROUP BY r.pair_id)
SELECT r.pair_id AS pair_id, coalesce(l.n, 0) AS n_left, coalesce(rt.n, 0) AS n_right,
       coalesce(b.n, 0) AS n_both, coalesce(l.n, 0) - coalesce(b.n, 0) AS n_left_only,
       coalesce(rt.n, 0) - coalesce(b.n, 0) AS n_right_only
FROM compare_requests r
LEFT JOIN cnt l ON l.dataset = r.left_dataset
LEFT JOIN cnt rt ON rt.dataset = r.right_dataset
LEFT JOIN both_ b ON b.pair_id = r.pair_id
