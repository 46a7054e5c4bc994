WITH b AS (SELECT * FROM (VALUES (0, 17, 'child'), (18, 64, 'working'), (65, 200, 'retired')) t(lo, hi, label)),
x AS (SELECT dataset, avg(monthly_income) AS a FROM person_records GROUP BY dataset)
SELECT d.dataset AS dataset, b.label AS label, count(*) AS n,
       CAST(sum(CASE WHEN d.monthly_income > x.a THEN 1 ELSE 0 END) AS BIGINT) AS n_above_avg
FROM person_records d JOIN b ON d.age BETWEEN b.lo AND b.hi JOIN x ON x.dataset = d.dataset
GROUP BY d.dataset, b.label
