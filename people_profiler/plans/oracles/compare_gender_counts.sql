WITH s AS (SELECT pair_id, 'left' AS side, left_dataset AS dataset FROM compare_requests
           UNION ALL SELECT pair_id, 'right', right_dataset FROM compare_requests)
SELECT s.pair_id AS pair_id, s.side AS side, p.gender AS gender, count(*) AS n
FROM s JOIN person_records p ON p.dataset = s.dataset
WHERE p.gender IS NOT NULL
GROUP BY s.pair_id, s.side, p.gender
