SELECT dataset, occupation, count(*) AS n FROM person_records WHERE occupation IS NOT NULL
GROUP BY dataset, occupation ORDER BY n DESC, dataset, occupation LIMIT 10
