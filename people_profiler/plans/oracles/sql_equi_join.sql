WITH g AS (SELECT dataset, gender AS v, count(*) AS n FROM person_records WHERE gender IS NOT NULL GROUP BY ALL),
c AS (SELECT dataset, category AS v, count(*) AS n FROM person_records WHERE category IS NOT NULL GROUP BY ALL),
s AS (SELECT dataset, state, count(*) AS n FROM person_records WHERE state IS NOT NULL GROUP BY ALL)
SELECT 'full' AS kind, coalesce(g.dataset, c.dataset) AS dataset, coalesce(g.v, c.v) AS v, g.n AS left_n, c.n AS right_n
FROM g FULL OUTER JOIN c ON g.dataset = c.dataset AND g.v = c.v
UNION ALL
SELECT 'left', d.dataset, d.gender, count(*), CAST(sum(s.n) AS BIGINT)
FROM person_records d LEFT JOIN s ON d.dataset = s.dataset AND d.state = s.state
WHERE d.gender IS NOT NULL GROUP BY d.dataset, d.gender
UNION ALL
SELECT 'inner', d.dataset, d.category, count(*), max(g.n)
FROM person_records d JOIN g ON d.dataset = g.dataset AND d.gender = g.v
WHERE d.category IS NOT NULL GROUP BY d.dataset, d.category
