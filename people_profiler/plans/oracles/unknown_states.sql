-- States without an exact entry, with the single entry equal after trimming
-- white space and lower-casing.
WITH c AS (SELECT dataset, state, count(*) AS n FROM person_records WHERE state IS NOT NULL GROUP BY dataset, state),
u AS (SELECT * FROM c WHERE state NOT IN (SELECT state FROM state_geo)),
f AS (SELECT lower(regexp_replace(state, '^\s+|\s+$', '', 'g')) AS fold, count(*) AS k, min(state) AS cand
      FROM state_geo GROUP BY 1)
SELECT u.dataset AS dataset, u.state AS state, u.n AS n, CASE WHEN f.k = 1 THEN f.cand END AS suggestion
FROM u LEFT JOIN f ON f.fold = lower(regexp_replace(u.state, '^\s+|\s+$', '', 'g'))
