"""One question per kind of user SQL, answered for every dataset at once.

All answers share one row form (``dataset, k1, k2, v``), so results of
different kinds of SQL can be listed, stored and compared in one table. Each
text is what a user could send as a request: one SELECT over ``data``.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from people_profiler.plans.sql_families import sql_query

# People per gender and category.
GENDER_CATEGORY = """
SELECT dataset, gender AS k1, category AS k2, count(*) AS v
FROM data
WHERE gender IS NOT NULL AND category IS NOT NULL
GROUP BY dataset, gender, category
"""

# Minors and adults.
MINORS_ADULTS = """
SELECT dataset, age_group AS k1, NULL AS k2, count(*) AS v
FROM (SELECT dataset, CASE WHEN age < 18 THEN 'minor' ELSE 'adult' END AS age_group
      FROM data WHERE age IS NOT NULL)
GROUP BY dataset, age_group
"""

# Different identifiers per occupation with more than five records.
PEOPLE_PER_OCCUPATION = """
SELECT dataset, occupation AS k1, NULL AS k2, count(DISTINCT aadhaar_id) AS v
FROM data
WHERE occupation IS NOT NULL
GROUP BY dataset, occupation
HAVING count(*) > 5
"""

# How many more women than men a state has, for states with both.
WOMEN_OVER_MEN = """
SELECT f.dataset, f.state AS k1, NULL AS k2, f.n - m.n AS v
FROM (SELECT dataset, state, count(*) AS n FROM data WHERE gender = 'Female' GROUP BY dataset, state) f
JOIN (SELECT dataset, state, count(*) AS n FROM data WHERE gender = 'Male' GROUP BY dataset, state) m
  ON f.dataset = m.dataset AND f.state = m.state
"""

# People per occupation who earn over half of their dataset's highest income.
HIGH_EARNERS = """
SELECT d.dataset, d.occupation AS k1, NULL AS k2, count(*) AS v
FROM data d
JOIN (SELECT dataset, max(monthly_income) AS highest FROM data GROUP BY dataset) top
  ON d.dataset = top.dataset AND d.monthly_income > top.highest / 2
WHERE d.occupation IS NOT NULL
GROUP BY d.dataset, d.occupation
"""

# Categories without anyone over a hundred.
PLAUSIBLE_CATEGORIES = """
SELECT dataset, category AS k1, NULL AS k2, count(*) AS v
FROM data d
WHERE category IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM data o WHERE o.dataset = d.dataset AND o.category = d.category AND o.age > 100)
GROUP BY dataset, category
"""

# People per gender and category, with totals per gender and per category.
GENDER_CATEGORY_TOTALS = """
SELECT dataset, gender AS k1, category AS k2, count(*) AS v
FROM data
WHERE gender IS NOT NULL AND category IS NOT NULL
GROUP BY GROUPING SETS ((dataset, gender, category), (dataset, gender), (dataset, category))
"""

# Occupations ranked by their number of records.
OCCUPATION_RANKS = """
SELECT dataset, occupation AS k1, NULL AS k2, rank() OVER (PARTITION BY dataset ORDER BY n DESC) AS v
FROM (SELECT dataset, occupation, count(*) AS n FROM data WHERE occupation IS NOT NULL GROUP BY dataset, occupation)
"""

# The three commonest cities.
COMMONEST_CITIES = """
SELECT dataset, city AS k1, NULL AS k2, n AS v
FROM (SELECT dataset, city, n, row_number() OVER (PARTITION BY dataset ORDER BY n DESC, city) AS place
      FROM (SELECT dataset, city, count(*) AS n FROM data WHERE city IS NOT NULL GROUP BY dataset, city))
WHERE place <= 3
"""

# First names that are some father's name too.
NAMES_OF_FATHERS = """
SELECT dataset, name AS k1, NULL AS k2, 1 AS v
FROM (SELECT dataset, first_name AS name FROM data INTERSECT SELECT dataset, father_name FROM data)
WHERE name IS NOT NULL
"""

# People per start of the birth date, usually its year.
BIRTH_DATE_STARTS = """
SELECT dataset, substring(dob, 1, 4) AS k1, NULL AS k2, count(*) AS v
FROM data
WHERE dob IS NOT NULL
GROUP BY dataset, substring(dob, 1, 4)
"""

# Words of street lines.
STREET_WORDS = """
SELECT dataset, word AS k1, NULL AS k2, count(*) AS v
FROM (SELECT dataset, explode(split(street, ' ')) AS word FROM data)
WHERE word <> ''
GROUP BY dataset, word
"""

ANSWERS = {
    "sql_query": GENDER_CATEGORY,
    "sql_filter_project": MINORS_ADULTS,
    "sql_aggregate": PEOPLE_PER_OCCUPATION,
    "sql_equi_join": WOMEN_OVER_MEN,
    "sql_theta_join": HIGH_EARNERS,
    "sql_subquery": PLAUSIBLE_CATEGORIES,
    "sql_grouping_sets": GENDER_CATEGORY_TOTALS,
    "sql_window": OCCUPATION_RANKS,
    "sql_top_k": COMMONEST_CITIES,
    "sql_set_ops": NAMES_OF_FATHERS,
    "sql_scalar_functions": BIRTH_DATE_STARTS,
    "sql_nested_functions": STREET_WORDS,
}


def answer_all(spark: SparkSession, people: DataFrame) -> DataFrame:
    """``family, dataset, k1, k2, v``: the answers of every kind of SQL."""
    answers = [
        sql_query(spark, people, text).select(
            F.lit(family).alias("family"), "dataset", "k1", F.col("k2").cast("string").alias("k2"), F.col("v").cast("long").alias("v")
        )
        for family, text in ANSWERS.items()
    ]
    return functools.reduce(DataFrame.unionAll, answers)
