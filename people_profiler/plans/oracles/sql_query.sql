SELECT dataset, gender, category, count(*) AS n FROM person_records GROUP BY dataset, gender, category
