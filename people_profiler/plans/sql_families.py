"""Representative user SQL over a dataset bound as ``data``.

Users reach joins, subqueries, grouping sets, windows, set operations and
the scalar and nested built-ins only through the SQL page. Each constant
below is one such query, written as a user would type it; it runs through
:func:`people_profiler.plans.sql_requests.bind_data`, so it passes the same
checks and binding as a submitted request. The queries are written to give
the same rows however Spark partitions the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from people_profiler.functions.sql_text import accepts
from people_profiler.plans.sql_requests import bind_data


class RejectedQueryError(ValueError):
    """The SQL text does not pass the two request checks."""


def sql_query(spark: SparkSession, dataset: DataFrame, sql_text: str) -> DataFrame:
    """Run one accepted SQL text over ``dataset`` bound as ``data``."""
    if not accepts(sql_text):
        raise RejectedQueryError("a query must start with SELECT and name the table data")
    return bind_data(spark, dataset, sql_text)


# People per dataset, gender and category.
GENDER_CATEGORY_COUNTS = """
SELECT dataset, gender, category, count(*) AS n
FROM data
GROUP BY dataset, gender, category
"""

# Expressions, CASE, CAST, IN, BETWEEN, LIKE and IS NULL.
FILTER_PROJECT = """
SELECT dataset, aadhaar_id, length(first_name) AS first_name_len,
       CASE WHEN age IS NULL THEN 'unknown'
            WHEN age < 18 THEN 'minor'
            WHEN age BETWEEN 18 AND 59 THEN 'adult'
            ELSE 'senior' END AS age_group,
       CAST(floor(monthly_income) AS BIGINT) AS income_whole,
       monthly_income IS NULL AS income_missing
FROM data
WHERE category IN ('A', 'B') AND state LIKE 'K%' AND dob IS NOT NULL
"""

# GROUP BY with HAVING, COUNT(DISTINCT), SUM, AVG, MIN, MAX and a percentile.
AGGREGATE = """
SELECT dataset, category, count(*) AS n, count(DISTINCT occupation) AS n_occupations,
       sum(age) AS age_sum, avg(monthly_income) AS avg_income, min(age) AS min_age,
       max(age) AS max_age,
       percentile_cont(0.5) WITHIN GROUP (ORDER BY age) AS median_age
FROM data
WHERE category IS NOT NULL
GROUP BY dataset, category
HAVING count(*) >= 5
"""

# Inner, left and full equi-joins between summaries of the same dataset.
# Request text must start with SELECT, so summaries are subqueries, not CTEs.
EQUI_JOIN = """
SELECT 'full' AS kind, coalesce(g.dataset, c.dataset) AS dataset, coalesce(g.v, c.v) AS v,
       g.n AS left_n, c.n AS right_n
FROM (SELECT dataset, gender AS v, count(*) AS n FROM data WHERE gender IS NOT NULL GROUP BY dataset, gender) g
FULL OUTER JOIN
     (SELECT dataset, category AS v, count(*) AS n FROM data WHERE category IS NOT NULL GROUP BY dataset, category) c
  ON g.dataset = c.dataset AND g.v = c.v
UNION ALL
SELECT 'left', d.dataset, d.gender, count(*), sum(s.n)
FROM data d
LEFT JOIN (SELECT dataset, state, count(*) AS n FROM data WHERE state IS NOT NULL GROUP BY dataset, state) s
  ON d.dataset = s.dataset AND d.state = s.state
WHERE d.gender IS NOT NULL
GROUP BY d.dataset, d.gender
UNION ALL
SELECT 'inner', d.dataset, d.category, count(*), max(g.n)
FROM data d
JOIN (SELECT dataset, gender AS v, count(*) AS n FROM data WHERE gender IS NOT NULL GROUP BY dataset, gender) g
  ON d.dataset = g.dataset AND d.gender = g.v
WHERE d.category IS NOT NULL
GROUP BY d.dataset, d.category
"""

# A range join to a small band table and an inequality join to per-dataset figures.
THETA_JOIN = """
SELECT d.dataset, b.label, count(*) AS n,
       sum(CASE WHEN d.monthly_income > x.a THEN 1 ELSE 0 END) AS n_above_avg
FROM data d
JOIN (SELECT * FROM VALUES (0, 17, 'child'), (18, 64, 'working'), (65, 200, 'retired') AS t(lo, hi, label)) b
  ON d.age BETWEEN b.lo AND b.hi
JOIN (SELECT dataset, avg(monthly_income) AS a FROM data GROUP BY dataset) x ON x.dataset = d.dataset
GROUP BY d.dataset, b.label
"""

# Scalar, IN and correlated EXISTS / NOT EXISTS subqueries.
SUBQUERY = """
SELECT dataset, count(*) AS n
FROM data d
WHERE monthly_income > (SELECT avg(x.monthly_income) FROM data x WHERE x.dataset = d.dataset)
  AND state IN (SELECT state FROM data WHERE category = 'A')
  AND NOT EXISTS (SELECT 1 FROM data y
                  WHERE y.dataset = d.dataset AND y.aadhaar_id = d.aadhaar_id AND y.age > d.age)
  AND EXISTS (SELECT 1 FROM data z WHERE z.dataset = d.dataset AND z.phone = d.phone AND z.phone <> '')
GROUP BY dataset
"""

# GROUPING SETS with grouping flags (ROLLUP and CUBE are shorthands for them).
GROUPING_SETS = """
SELECT dataset, gender, category, grouping(gender) AS g_gender, grouping(category) AS g_category,
       count(*) AS n
FROM data
GROUP BY GROUPING SETS ((dataset, gender, category), (dataset, gender), (dataset, category), (dataset))
"""

# Ranking, LAG, LEAD, a ROWS frame and a RANGE frame over per-age counts.
WINDOW = """
SELECT dataset, age, n,
       rank() OVER (PARTITION BY dataset ORDER BY n DESC) AS rank_by_n,
       lag(n) OVER (PARTITION BY dataset ORDER BY age) AS prev_n,
       lead(n) OVER (PARTITION BY dataset ORDER BY age) AS next_n,
       sum(n) OVER (PARTITION BY dataset ORDER BY age ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS n_last3,
       sum(n) OVER (PARTITION BY dataset ORDER BY age RANGE BETWEEN 5 PRECEDING AND CURRENT ROW) AS n_5years
FROM (SELECT dataset, age, count(*) AS n FROM data WHERE age IS NOT NULL GROUP BY dataset, age) per_age
"""

# ORDER BY with LIMIT on a unique ordering.
TOP_K = """
SELECT dataset, occupation, count(*) AS n
FROM data
WHERE occupation IS NOT NULL
GROUP BY dataset, occupation
ORDER BY n DESC, dataset, occupation
LIMIT 10
"""

# UNION, INTERSECT and EXCEPT, each with and without ALL.
SET_OPS = """
SELECT 'union' AS op, count(*) AS n FROM (
  SELECT dataset, state FROM data WHERE category = 'A' UNION SELECT dataset, state FROM data WHERE category = 'B') u
UNION ALL SELECT 'union_all', count(*) FROM (
  SELECT dataset, state FROM data WHERE category = 'A' UNION ALL SELECT dataset, state FROM data WHERE category = 'B') u
UNION ALL SELECT 'intersect', count(*) FROM (
  SELECT dataset, state FROM data WHERE category = 'A' INTERSECT SELECT dataset, state FROM data WHERE category = 'B') u
UNION ALL SELECT 'intersect_all', count(*) FROM (
  SELECT dataset, state FROM data WHERE category = 'A' INTERSECT ALL SELECT dataset, state FROM data WHERE category = 'B') u
UNION ALL SELECT 'except', count(*) FROM (
  SELECT dataset, state FROM data WHERE category = 'A' EXCEPT SELECT dataset, state FROM data WHERE category = 'B') u
UNION ALL SELECT 'except_all', count(*) FROM (
  SELECT dataset, state FROM data WHERE category = 'A' EXCEPT ALL SELECT dataset, state FROM data WHERE category = 'B') u
"""

# String, date and math built-ins.
SCALAR_FUNCTIONS = """
SELECT dataset, aadhaar_id,
       lower(gender) AS gender_lower,
       length(street) AS street_len,
       substring(dob, 1, 4) AS dob_head,
       try_cast(substring(dob, 1, 4) AS INT) AS dob_year,
       concat_ws('-', category, state) AS category_state,
       lpad(postalCode, 8, '0') AS postal_padded,
       replace(phone, '+91', '') AS phone_plain,
       abs(age - 40) AS age_gap,
       floor(monthly_income / 1000) AS income_thousands,
       sqrt(greatest(monthly_income, 0)) >= 100 AS income_ge_10k,
       nullif(occupation, '') AS occupation_or_null,
       extract(YEAR FROM DATE '2025-07-01') - try_cast(substring(dob, 1, 4) AS INT) AS years_since_dob_head
FROM data
"""

# Array, map, struct and JSON built-ins, and explode. Greatest texts need sorted
# rows, so equal words are counted first and their parts summed without the texts.
NESTED_FUNCTIONS = """
SELECT dataset, word, sum(n) AS n,
       max(get_json_object(to_json(named_struct('c', category)), '$.c')) AS some_category,
       sum(n_parts) AS n_parts,
       max(element_at(map('g', gender), 'g')) AS some_gender
FROM (
  SELECT dataset, category, gender, word, count(*) AS n, sum(n_parts) AS n_parts
  FROM (
    SELECT dataset, category, gender, size(split(street, ' ')) AS n_parts, explode(split(street, ' ')) AS word
    FROM data WHERE street IS NOT NULL)
  GROUP BY dataset, category, gender, word)
GROUP BY dataset, word
"""

FAMILIES = {
    "sql_query": GENDER_CATEGORY_COUNTS,
    "sql_filter_project": FILTER_PROJECT,
    "sql_aggregate": AGGREGATE,
    "sql_equi_join": EQUI_JOIN,
    "sql_theta_join": THETA_JOIN,
    "sql_subquery": SUBQUERY,
    "sql_grouping_sets": GROUPING_SETS,
    "sql_window": WINDOW,
    "sql_top_k": TOP_K,
    "sql_set_ops": SET_OPS,
    "sql_scalar_functions": SCALAR_FUNCTIONS,
    "sql_nested_functions": NESTED_FUNCTIONS,
}
