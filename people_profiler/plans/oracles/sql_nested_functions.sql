WITH w AS (SELECT dataset, category, gender, string_split(street, ' ') AS parts FROM person_records
           WHERE street IS NOT NULL),
x AS (SELECT dataset, category, gender, parts, unnest(parts) AS word FROM w)
SELECT dataset, word, count(*) AS n, max(category) AS some_category, CAST(sum(len(parts)) AS BIGINT) AS n_parts,
       max(gender) AS some_gender
FROM x GROUP BY dataset, word
