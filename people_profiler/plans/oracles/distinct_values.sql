WITH l AS (
  SELECT dataset, 'gender' AS dimension, gender AS value FROM person_records
  UNION ALL SELECT dataset, 'occupation', occupation FROM person_records
  UNION ALL SELECT dataset, 'category', category FROM person_records
  UNION ALL SELECT dataset, 'state', state FROM person_records)
SELECT dataset, dimension, value, count(*) AS n FROM l WHERE value IS NOT NULL
GROUP BY dataset, dimension, value
