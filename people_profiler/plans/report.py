"""The profile report: one table per chart, computed per dataset.

Every function takes typed person rows (see ``schema.TYPED_SCHEMA``) with a
dataset column named by ``key`` and returns the numbers the chart plots, as
a long-format DataFrame. Repeated rows count each time. NULL dimension
values are left out (except for state counts, where NULL is a group), ''
is an ordinary value, and values compare exactly.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from people_profiler.functions.bands import all_bands, band_index, band_label
from people_profiler.operators.counts import count_by, crosstab
from people_profiler.operators.density import kde_on_grid
from people_profiler.operators.histograms import RANGE_OVER_20, SPREAD, round_width_histogram
from people_profiler.operators.quantiles import MIDPOINT, BoxParts
from people_profiler.operators.ranking import ordinal
from people_profiler.runtime import freeze, maybe_broadcast, null_safe_join, run_concurrently

KEY = "dataset"

# The person columns the report reads; everything else can be pruned early.
REPORT_COLUMNS = ["gender", "age", "occupation", "monthly_income", "category", "state"]


def gender_vs_category_stacked(people: DataFrame, key: str = KEY, weight: str | None = None) -> DataFrame:
    """Gender x category grid per dataset; pairs that never occur are NULL."""
    return crosstab(people, [key], "gender", "category", fill_zero=False, weight=weight)


def occupation_count(people: DataFrame, key: str = KEY, weight: str | None = None) -> DataFrame:
    """People per occupation, ranked by count then occupation."""
    counts = count_by(people, [key, "occupation"], drop_null=["occupation"], weight=weight)
    # Occupations are free text, so a dataset may have very many; rank them
    # with the distributed ordinal instead of a window over the whole dataset.
    ranked = ordinal(counts.withColumn("_neg_n", -F.col("n")), [key], ["_neg_n", "occupation"], out="_pos")
    return ranked.select(
        key, "occupation", F.col("n").cast("long").alias("n"), (F.col("_pos") + 1).cast("int").alias("rank")
    )


def with_age_band(people: DataFrame) -> DataFrame:
    """Add band_index (unless present, as in rolled-up counts) and its label."""
    banded = people if "band_index" in people.columns else people.withColumn("band_index", band_index("age"))
    return banded.withColumn("age_band", band_label("band_index"))


def age_distribution_bar(people: DataFrame, key: str = KEY, weight: str | None = None) -> DataFrame:
    """People per twenty-year band, all five bands listed for every dataset."""
    counts = count_by(with_age_band(people), [key, "band_index"], drop_null=["band_index"], weight=weight)
    bands = people.select(key).distinct().select(key, F.inline(all_bands()))
    return null_safe_join(bands, counts, [key, "band_index"], "left").select(
        key,
        F.col("band_index").cast("int").alias("band_index"),
        "age_band",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )


def category_distribution_pie(people: DataFrame, key: str = KEY, weight: str | None = None) -> DataFrame:
    counts = count_by(people, [key, "category"], drop_null=["category"], weight=weight)
    totals = counts.groupBy(key).agg(F.sum("n").alias("_total"))
    return null_safe_join(counts, totals, [key]).select(
        key, "category", F.col("n").cast("long").alias("n"), (F.lit(100.0) * F.col("n") / F.col("_total")).alias("pct")
    )


def gender_by_occupation_stacked(people: DataFrame, key: str = KEY, weight: str | None = None) -> DataFrame:
    """Occupation x gender grid per dataset; pairs that never occur are 0."""
    return crosstab(people, [key], "occupation", "gender", fill_zero=True, weight=weight)


def age_by_category_bar(people: DataFrame, key: str = KEY) -> DataFrame:
    return (
        people.where(F.col("category").isNotNull())
        .groupBy(key, "category")
        .agg(F.sum("age").cast("long").alias("age_sum"), F.count("age").cast("long").alias("n"))
    )


def category_within_occupation(people: DataFrame, key: str = KEY, weight: str | None = None) -> DataFrame:
    return count_by(people, [key, "occupation", "category"], drop_null=["occupation", "category"], weight=weight)


def occupation_within_age_group(people: DataFrame, key: str = KEY, weight: str | None = None) -> DataFrame:
    banded = with_age_band(people)
    counts = count_by(
        banded, [key, "band_index", "occupation"], drop_null=["band_index", "occupation"], weight=weight
    )
    return counts.select(
        key,
        F.col("band_index").cast("int").alias("band_index"),
        band_label("band_index").alias("age_band"),
        "occupation",
        F.col("n").cast("long").alias("n"),
    )


def gender_within_category(people: DataFrame, key: str = KEY, weight: str | None = None) -> DataFrame:
    return count_by(people, [key, "category", "gender"], drop_null=["category", "gender"], weight=weight)


def occupation_within_category(people: DataFrame, key: str = KEY, weight: str | None = None) -> DataFrame:
    return count_by(people, [key, "category", "occupation"], drop_null=["category", "occupation"], weight=weight)


def occupation_within_gender_category(people: DataFrame, key: str = KEY, weight: str | None = None) -> DataFrame:
    """Occupation x gender counts inside each category, zero-filled over the
    occupations and genders seen in that category."""
    return crosstab(
        people.where(F.col("category").isNotNull()),
        [key, "category"],
        "occupation",
        "gender",
        fill_zero=True,
        weight=weight,
    )


def state_counts(people: DataFrame, key: str = KEY, weight: str | None = None) -> DataFrame:
    """People per state value; NULL is a group of its own."""
    return count_by(people, [key, "state"], weight=weight)


def state_counts_map(people: DataFrame, geo: DataFrame, key: str = KEY, weight: str | None = None) -> DataFrame:
    """State counts with map positions by exact name; unknown states at (0, 0)."""
    return place_on_map(state_counts(people, key, weight), geo, key)


def place_on_map(counts: DataFrame, geo: DataFrame, key: str = KEY) -> DataFrame:
    """Attach lat/lon and a marker label to (key, state, n) rows."""
    lookup = maybe_broadcast(
        geo.select(F.col("state").alias("_geo_state"), F.col("lat").alias("_lat"), F.col("lon").alias("_lon"))
    )
    joined = counts.join(lookup, counts["state"] == lookup["_geo_state"], "left")
    return joined.select(
        key,
        "state",
        F.col("n").cast("long").alias("n"),
        F.coalesce("_lat", F.lit(0.0)).alias("lat"),
        F.coalesce("_lon", F.lit(0.0)).alias("lon"),
        F.concat(F.coalesce(F.col("state"), F.lit("None")), F.lit(": "), F.col("n").cast("string"), F.lit(" persons")).alias("label"),
        F.col("_geo_state").isNotNull().alias("matched"),
    )


def age_vs_monthly_income_by_gender_scatter(people: DataFrame, key: str = KEY) -> DataFrame:
    return count_by(
        people, [key, "gender", "age", "monthly_income"], drop_null=["gender", "age", "monthly_income"]
    )


def age_distribution_histogram(people: DataFrame, key: str = KEY) -> DataFrame:
    return round_width_histogram(people, [key], "age", RANGE_OVER_20)


def monthly_income_distribution_probability(people: DataFrame, key: str = KEY) -> DataFrame:
    return round_width_histogram(people, [key], "monthly_income", SPREAD, with_density=True)


def age_distribution_by_gender_stacked(people: DataFrame, key: str = KEY) -> DataFrame:
    """Age histogram per gender; one width per dataset from all genders."""
    rows = people.where(F.col("gender").isNotNull())
    return round_width_histogram(rows, [key], "age", RANGE_OVER_20, extra_keys=["gender"])


def age_box_parts(people: DataFrame, key: str = KEY) -> BoxParts:
    """The ranking behind the age-by-occupation box plot."""
    return BoxParts(people.where(F.col("occupation").isNotNull()), [key, "occupation"], "age", MIDPOINT)


def income_category_box_parts(people: DataFrame, key: str = KEY) -> BoxParts:
    """The ranking behind the income-by-category box plot."""
    return BoxParts(people.where(F.col("category").isNotNull()), [key, "category"], "monthly_income", MIDPOINT)


def income_gender_box_parts(people: DataFrame, key: str = KEY) -> BoxParts:
    """The ranking behind the income violin and its inner box."""
    rows = people.where(F.col("gender").isNotNull() & F.col("monthly_income").isNotNull())
    return BoxParts(rows, [key, "gender"], "monthly_income", MIDPOINT)


def age_distribution_vs_occupation_boxplot(
    people: DataFrame, key: str = KEY, parts: BoxParts | None = None
) -> DataFrame:
    return (parts or age_box_parts(people, key)).stats()


def monthly_income_distribution_by_category_boxplot(
    people: DataFrame, key: str = KEY, parts: BoxParts | None = None
) -> DataFrame:
    return (parts or income_category_box_parts(people, key)).stats()


def monthly_income_vs_gender_violin_box(
    people: DataFrame, key: str = KEY, parts: BoxParts | None = None
) -> DataFrame:
    """The violin's inner box and mean line per gender."""
    rows = people.where(F.col("gender").isNotNull() & F.col("monthly_income").isNotNull())
    box = (parts or income_gender_box_parts(people, key)).stats()
    means = rows.groupBy(key, "gender").agg(F.avg("monthly_income").alias("mean"))
    joined = null_safe_join(box, means, [key, "gender"])
    return joined.select(
        key, "gender", "mean", "n", "min", "q1", "median", "q3", "max", "whisker_lo", "whisker_hi", "n_outliers"
    )


def monthly_income_vs_gender_violin(
    people: DataFrame, key: str = KEY, points: int = 100, parts: BoxParts | None = None
) -> DataFrame:
    """Income density per gender on a 100-point grid (Silverman bandwidth)."""
    rows = people.where(F.col("gender").isNotNull() & F.col("monthly_income").isNotNull())
    keys = [key, "gender"]
    q = (parts or income_gender_box_parts(people, key)).quartiles.select(*keys, "n", "min", "max", "q1", "q3")
    sd = rows.groupBy(*keys).agg(F.stddev_samp("monthly_income").alias("sd"))
    stats = null_safe_join(q, sd, keys)
    iqr = F.col("q3") - F.col("q1")
    spread = F.when(iqr > 0, F.least(F.col("sd"), iqr / F.lit(1.349))).otherwise(F.col("sd"))
    h = F.lit(1.059) * spread * F.pow(F.col("n").cast("double"), F.lit(-0.2))
    params = (
        stats.where((F.col("n") >= 2) & (F.col("sd") > 0))
        .withColumn("h", h)
        .withColumn("lo", F.col("min") - F.lit(2.0) * F.col("h"))
        .withColumn("hi", F.col("max") + F.lit(2.0) * F.col("h"))
    )
    return kde_on_grid(rows, keys, "monthly_income", params, points)


def box_outliers(
    people: DataFrame, key: str = KEY, age_parts: BoxParts | None = None, income_parts: BoxParts | None = None
) -> DataFrame:
    """Points beyond the whiskers of the age-by-occupation and the
    income-by-category box plots."""
    age = (age_parts or age_box_parts(people, key)).outliers().select(
        key, F.lit("age_by_occupation").alias("source"), F.col("occupation").alias("group_value"), "value", "n"
    )
    income = (income_parts or income_category_box_parts(people, key)).outliers().select(
        key, F.lit("income_by_category").alias("source"), F.col("category").alias("group_value"), "value", "n"
    )
    return age.unionByName(income)


# Report tables in the order the report computes them; each takes
# (people, key) except state_counts_map, which also needs the geo table.
REPORT_TABLES = [
    "gender_vs_category_stacked",
    "occupation_count",
    "age_distribution_histogram",
    "age_distribution_bar",
    "monthly_income_distribution_probability",
    "category_distribution_pie",
    "age_distribution_by_gender_stacked",
    "gender_by_occupation_stacked",
    "age_distribution_vs_occupation_boxplot",
    "age_by_category_bar",
    "monthly_income_vs_gender_violin",
    "monthly_income_vs_gender_violin_box",
    "category_within_occupation",
    "occupation_within_age_group",
    "age_vs_monthly_income_by_gender_scatter",
    "gender_within_category",
    "monthly_income_distribution_by_category_boxplot",
    "occupation_within_category",
    "occupation_within_gender_category",
    "state_counts",
    "box_outliers",
    "state_counts_map",
]


# Count tables that roll up from counts per (dataset, gender, category,
# occupation, state, band_index); each accepts a ``weight`` column.
COUNT_TABLES = [
    "gender_vs_category_stacked",
    "occupation_count",
    "age_distribution_bar",
    "category_distribution_pie",
    "gender_by_occupation_stacked",
    "category_within_occupation",
    "occupation_within_age_group",
    "gender_within_category",
    "occupation_within_category",
    "occupation_within_gender_category",
    "state_counts",
    "state_counts_map",
]


def report_table(
    name: str, people: DataFrame, geo: DataFrame, key: str = KEY, weight: str | None = None
) -> DataFrame:
    """One report table by name; ``weight`` only for the count tables."""
    if name not in REPORT_TABLES:
        raise KeyError(f"unknown report table {name!r}")
    fn = globals()[name]
    extra = {"weight": weight} if weight else {}
    if weight and name not in COUNT_TABLES:
        raise ValueError(f"{name} does not roll up from counts")
    return fn(people, geo, key, **extra) if name == "state_counts_map" else fn(people, key, **extra)


def report_tables(people: DataFrame, geo: DataFrame, key: str = KEY) -> dict[str, DataFrame]:
    """All report tables. The count tables are rolled up from one table of
    counts, so the rows are aggregated once and not once for each of them."""
    counts = freeze(
        people.groupBy(key, "gender", "category", "occupation", "state", band_index("age").alias("band_index")).agg(
            F.count(F.lit(1)).alias("n_people")
        )
    )
    tables = distribution_tables(people, key)
    for name in REPORT_TABLES:
        if name in COUNT_TABLES:
            tables[name] = report_table(name, counts, geo, key, weight="n_people")
        elif name not in tables:
            tables[name] = report_table(name, people, geo, key)
    return tables


def report_row_counts(people: DataFrame, geo: DataFrame, key: str = KEY) -> DataFrame:
    """``key, plot_type, n_rows``: how many rows each report table has for each
    dataset, tables without rows included."""
    names = F.explode(F.array(*map(F.lit, REPORT_TABLES))).alias("plot_type")
    tables = report_tables(people, geo, key)
    found = functools.reduce(
        DataFrame.unionAll, [tables[name].select(key, F.lit(name).alias("plot_type")) for name in REPORT_TABLES]
    )
    counts = found.groupBy(key, "plot_type").agg(F.count(F.lit(1)).alias("n_rows"))
    return people.select(key).distinct().select(key, names).join(counts, [key, "plot_type"], "left").select(
        key, "plot_type", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows")
    )


def distribution_tables(people: DataFrame, key: str = KEY) -> dict[str, DataFrame]:
    """The five tables built on rankings, sharing one ranking per (group,
    value) pair instead of ranking again for each table."""
    # Each ranking is materialised when built; the three are independent.
    age, income_cat, income_gen = run_concurrently(
        [
            lambda: age_box_parts(people, key),
            lambda: income_category_box_parts(people, key),
            lambda: income_gender_box_parts(people, key),
        ],
        workers=3,
    )
    return {
        "age_distribution_vs_occupation_boxplot": age_distribution_vs_occupation_boxplot(people, key, age),
        "monthly_income_distribution_by_category_boxplot": monthly_income_distribution_by_category_boxplot(
            people, key, income_cat
        ),
        "monthly_income_vs_gender_violin_box": monthly_income_vs_gender_violin_box(people, key, income_gen),
        "monthly_income_vs_gender_violin": monthly_income_vs_gender_violin(people, key, parts=income_gen),
        "box_outliers": box_outliers(people, key, age, income_cat),
    }
