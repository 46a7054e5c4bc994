SELECT dataset, gender, category, CAST(grouping(gender) AS TINYINT) AS g_gender,
       CAST(grouping(category) AS TINYINT) AS g_category, count(*) AS n
FROM person_records
GROUP BY GROUPING SETS ((dataset, gender, category), (dataset, gender), (dataset, category), (dataset))
