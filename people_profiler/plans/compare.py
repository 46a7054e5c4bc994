"""Side-by-side comparison of two datasets.

A comparison request names a left and a right dataset. Each view is
computed once per named dataset and then attached to every (pair_id, side)
that names it, so a dataset compared many times is still scanned once and
the same dataset on both sides gives identical sides. Requests come as a
DataFrame ``pair_id, left_dataset, right_dataset``. Each view also works on
counted values: with ``weight`` a row counts as that many people.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from people_profiler.functions.lines import trim_ws
from people_profiler.operators.counts import count_by
from people_profiler.operators.density import kde_on_grid
from people_profiler.operators.histograms import auto_bins, auto_histogram
from people_profiler.operators.quantiles import LINEAR, box_stats
from people_profiler.runtime import maybe_broadcast, null_safe_join

NUMERIC = ["age", "monthly_income"]
PAIR = ["left_dataset", "right_dataset"]


def sides(requests: DataFrame) -> DataFrame:
    """pair_id, side ('left' or 'right'), dataset."""
    return requests.select(
        "pair_id",
        F.inline(
            F.array(
                F.struct(F.lit("left").alias("side"), F.col("left_dataset").alias("dataset")),
                F.struct(F.lit("right").alias("side"), F.col("right_dataset").alias("dataset")),
            )
        ),
    )


def named_people(people: DataFrame, requests: DataFrame) -> DataFrame:
    """Rows of the datasets some request names."""
    names = sides(requests).select("dataset").distinct()
    return people.join(names, "dataset", "left_semi")


def _per_side(per_dataset: DataFrame, requests: DataFrame) -> DataFrame:
    return sides(requests).join(per_dataset, "dataset").drop("dataset")


def compare_gender_counts(people: DataFrame, requests: DataFrame, weight: str | None = None) -> DataFrame:
    counts = count_by(named_people(people, requests), ["dataset", "gender"], drop_null=["gender"], weight=weight)
    return _per_side(counts, requests).select("pair_id", "side", "gender", "n")


def compare_income_age_points(people: DataFrame, requests: DataFrame, weight: str | None = None) -> DataFrame:
    counts = count_by(
        named_people(people, requests),
        ["dataset", "gender", "monthly_income", "age"],
        drop_null=["gender", "monthly_income", "age"],
        weight=weight,
    )
    return _per_side(counts, requests).select("pair_id", "side", "gender", "monthly_income", "age", "n")


def compare_pair_points(people: DataFrame, requests: DataFrame, weight: str | None = None) -> DataFrame:
    """Points of (age, monthly_income) and (monthly_income, age), merged and counted."""
    pts = count_by(
        named_people(people, requests),
        ["dataset", "age", "monthly_income"],
        drop_null=["age", "monthly_income"],
        weight=weight,
    )
    a, m = F.col("age").cast("double"), F.col("monthly_income").cast("double")
    both = pts.select(
        "dataset",
        "n",
        F.inline(
            F.array(
                F.struct(F.lit("age").alias("x_col"), F.lit("monthly_income").alias("y_col"), a.alias("x"), m.alias("y")),
                F.struct(F.lit("monthly_income").alias("x_col"), F.lit("age").alias("y_col"), m.alias("x"), a.alias("y")),
            )
        ),
    )
    return _per_side(both, requests).select("pair_id", "side", "x_col", "y_col", "x", "y", "n")


def compare_correlation(people: DataFrame, requests: DataFrame, weight: str | None = None) -> DataFrame:
    """Pearson r of every ordered pair of numeric columns, diagonal included;
    NULL for fewer than two complete rows or a constant column."""
    rows = named_people(people, requests).withColumn("_w", F.col(weight) if weight else F.lit(1))
    points = [
        F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(a).cast("double").alias("x"), F.col(b).cast("double").alias("y"))
        for a in NUMERIC
        for b in NUMERIC
    ]
    keys = ["dataset", "col_a", "col_b"]
    both = rows.select("dataset", "_w", F.inline(F.array(*points))).where("x IS NOT NULL AND y IS NOT NULL")
    mean = lambda c: (F.sum(F.col(c) * F.col("_w")) / F.sum("_w")).alias(f"_{c}")
    varies = ((F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))).alias("_varies")
    centres = both.groupBy(*keys).agg(mean("x"), mean("y"), varies).where("_varies")
    dx, dy = F.col("x") - F.col("_x"), F.col("y") - F.col("_y")
    total = lambda c: F.sum(c * F.col("_w"))
    r = total(dx * dy) / F.sqrt(total(dx * dx)) / F.sqrt(total(dy * dy))
    values = null_safe_join(both, maybe_broadcast(centres), keys).groupBy(*keys).agg(r.alias("r"))
    all_pairs = F.array(
        *[F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b")) for a in NUMERIC for b in NUMERIC]
    )
    grid = sides(requests).select("pair_id", "side", "dataset", F.inline(all_pairs))
    return null_safe_join(grid, values, ["dataset", "col_a", "col_b"], "left").select(
        "pair_id", "side", "col_a", "col_b", "r"
    )


def compare_age_histogram(people: DataFrame, requests: DataFrame, weight: str | None = None) -> DataFrame:
    hist = auto_histogram(named_people(people, requests), ["dataset"], "age", weight)
    return _per_side(hist, requests).select("pair_id", "side", "bin_index", "bin_lo", "bin_hi", "n")


def compare_pair_histograms(people: DataFrame, requests: DataFrame, weight: str | None = None) -> DataFrame:
    rows = named_people(people, requests)
    long = rows.select(
        "dataset",
        *([weight] if weight else []),
        F.inline(
            F.array(*[F.struct(F.lit(c).alias("col"), F.col(c).cast("double").alias("value")) for c in NUMERIC])
        ),
    )
    hist = auto_histogram(long, ["dataset", "col"], "value", weight)
    return _per_side(hist, requests).select("pair_id", "side", "col", "bin_index", "bin_lo", "bin_hi", "n")


def compare_age_kde(
    people: DataFrame, requests: DataFrame, weight: str | None = None, points: int = 200
) -> DataFrame:
    """Age density (Scott bandwidth) on 200 points over [min, max], with the
    density scaled to the counts of the side's age histogram."""
    rows = named_people(people, requests).where(F.col("age").isNotNull())
    age, n = F.col("age").cast("double"), F.col(weight) if weight else F.lit(1)
    centres = rows.groupBy("dataset").agg((F.sum(age * n) / F.sum(n)).alias("_mean"), F.sum(n).alias("_n"))
    off = (age - F.col("_mean")) * (age - F.col("_mean"))
    spread = F.when(F.min("age") < F.max("age"), F.sqrt(F.sum(off * n) / (F.max("_n") - 1))).otherwise(0.0)
    stats = null_safe_join(rows, maybe_broadcast(centres), ["dataset"]).groupBy("dataset").agg(spread.alias("sd"))
    bins = auto_bins(rows, ["dataset"], "age", weight)
    params = (
        null_safe_join(bins, stats, ["dataset"])
        .where((F.col("n") >= 2) & (F.col("sd") > 0))
        .select(
            "dataset",
            "n",
            "w",
            (F.col("sd") * F.pow(F.col("n").cast("double"), F.lit(-0.2))).alias("h"),
            F.col("min").alias("lo"),
            F.col("max").alias("hi"),
        )
    )
    curve = kde_on_grid(rows, ["dataset"], "age", params, points, weight)
    scaled = null_safe_join(curve, params.select("dataset", "n", "w"), ["dataset"]).withColumn(
        "scaled_count", F.col("density") * F.col("n") * F.col("w")
    )
    return _per_side(scaled, requests).select("pair_id", "side", "grid_index", "x", "density", "scaled_count")


def compare_age_box_by_gender(people: DataFrame, requests: DataFrame, weight: str | None = None) -> DataFrame:
    rows = named_people(people, requests).where(F.col("gender").isNotNull())
    box = box_stats(rows, ["dataset", "gender"], "age", LINEAR, weight)
    return _per_side(box, requests).select(
        "pair_id", "side", "gender", "n", "min", "q1", "median", "q3", "max", "whisker_lo", "whisker_hi", "n_outliers"
    )


VIEWS = {
    "compare_correlation": compare_correlation,
    "compare_pair_points": compare_pair_points,
    "compare_pair_histograms": compare_pair_histograms,
    "compare_gender_counts": compare_gender_counts,
    "compare_income_age_points": compare_income_age_points,
    "compare_age_histogram": compare_age_histogram,
    "compare_age_kde": compare_age_kde,
    "compare_age_box_by_gender": compare_age_box_by_gender,
}


def compare_id_overlap(people: DataFrame, requests: DataFrame) -> DataFrame:
    """Distinct identifiers in both datasets, only the left, only the right."""
    ids = named_people(people, requests).where(F.col("aadhaar_id").isNotNull()).select("dataset", "aadhaar_id").distinct()
    n_ids = ids.groupBy("dataset").agg(F.count(F.lit(1)).alias("_n"))
    pairs = requests.select("pair_id", *PAIR)
    left_ids = ids.withColumnRenamed("dataset", "left_dataset").join(pairs.select(*PAIR).distinct(), "left_dataset")
    both = (
        left_ids.join(ids.withColumnRenamed("dataset", "right_dataset"), ["right_dataset", "aadhaar_id"])
        .groupBy(*PAIR)
        .agg(F.count(F.lit(1)).alias("n_both"))
    )
    counted = (
        pairs.join(n_ids.withColumnRenamed("dataset", "left_dataset").withColumnRenamed("_n", "n_left"), "left_dataset", "left")
        .join(n_ids.withColumnRenamed("dataset", "right_dataset").withColumnRenamed("_n", "n_right"), "right_dataset", "left")
        .join(both, PAIR, "left")
    )
    nl, nr, nb = (F.coalesce(F.col(c), F.lit(0)).cast("long") for c in ("n_left", "n_right", "n_both"))
    return counted.select(
        "pair_id",
        nl.alias("n_left"),
        nr.alias("n_right"),
        nb.alias("n_both"),
        (nl - nb).alias("n_left_only"),
        (nr - nb).alias("n_right_only"),
    )


def link_candidates(people: DataFrame, requests: DataFrame) -> DataFrame:
    """Record links between the two datasets of each request: same dob text,
    same surname after trimming and lower-casing, ages at most one apart.

    Rows are first collapsed to (dataset, id, dob, surname, age) with a count,
    and ages are matched by an equi-join on age - 1, age and age + 1, so the
    join never compares all pairs of a block.
    """
    surname = F.lower(trim_ws("second_name"))
    usable = named_people(people, requests).where(
        F.col("aadhaar_id").isNotNull()
        & F.col("dob").isNotNull()
        & (F.col("dob") != "")
        & F.col("second_name").isNotNull()
        & F.col("age").isNotNull()
    )
    keyed = usable.groupBy("dataset", "aadhaar_id", "dob", surname.alias("surname"), "age").agg(
        F.count(F.lit(1)).alias("_c")
    )
    pairs = requests.select(*PAIR).distinct()
    left = keyed.join(pairs, keyed["dataset"] == pairs["left_dataset"]).select(
        *PAIR, "dob", "surname", "age", F.col("aadhaar_id").alias("left_id"), F.col("_c").alias("_cl")
    )
    right = keyed.join(pairs, keyed["dataset"] == pairs["right_dataset"]).select(
        *PAIR,
        "dob",
        "surname",
        F.explode(F.array(F.col("age") - 1, F.col("age"), F.col("age") + 1)).alias("age"),
        F.col("aadhaar_id").alias("right_id"),
        F.col("_c").alias("_cr"),
    )
    matched = left.join(right, [*PAIR, "dob", "surname", "age"])
    links = matched.groupBy(*PAIR, "left_id", "right_id").agg(
        F.sum(F.col("_cl") * F.col("_cr")).cast("long").alias("n")
    )
    return requests.select("pair_id", *PAIR).join(links, PAIR).select("pair_id", "left_id", "right_id", "n")
