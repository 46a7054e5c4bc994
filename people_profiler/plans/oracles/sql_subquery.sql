SELECT dataset, count(*) AS n
FROM person_records d
WHERE monthly_income > (SELECT avg(x.monthly_income) FROM person_records x WHERE x.dataset = d.dataset)
  AND state IN (SELECT state FROM person_records WHERE category = 'A')
  AND NOT EXISTS (SELECT 1 FROM person_records y WHERE y.dataset = d.dataset AND y.aadhaar_id = d.aadhaar_id AND y.age > d.age)
  AND EXISTS (SELECT 1 FROM person_records z WHERE z.dataset = d.dataset AND z.phone = d.phone AND z.phone <> '')
GROUP BY dataset
