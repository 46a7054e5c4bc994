"""How two compared datasets differ: in their make-up and person by person.

Requests name a left and a right dataset, as in
:mod:`people_profiler.plans.compare`. Each pair of datasets is worked on once,
however many requests name it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from people_profiler.operators.ranking import running_total
from people_profiler.plans.compare import NUMERIC, PAIR, named_people
from people_profiler.runtime import freeze, maybe_broadcast
from people_profiler.schema import DIMENSIONS, PERSON_FIELDS

LEFT, RIGHT = 1, 2


def _sides(requests: DataFrame) -> DataFrame:
    """``left_dataset, right_dataset, side, dataset`` of each pair to compare.
    Equal names are left out: a dataset does not differ from itself."""
    pairs = requests.select(*PAIR).where("left_dataset != right_dataset").distinct()
    side = lambda number, name: F.struct(F.lit(number).alias("side"), F.col(name).alias("dataset"))
    return maybe_broadcast(pairs.select(*PAIR, F.inline(F.array(side(LEFT, "left_dataset"), side(RIGHT, "right_dataset")))))


def _field(name: str) -> Column:
    """A person field as a row of its own; numbers and text have a column each."""
    number = F.col(name).cast("double") if name in NUMERIC else F.lit(None).cast("double")
    text = F.lit(None).cast("string") if name in NUMERIC else F.col(name)
    return F.struct(F.lit(name).alias("field"), text.alias("text_value"), number.alias("number_value"))


def compare_distances(people: DataFrame, requests: DataFrame) -> DataFrame:
    """How far apart both sides are in each report column, from 0 (equal) to 1.

    For text it is the share of one side's rows that would have to take another
    value to match the other side (total variation), for numbers the greatest
    gap between the two cumulative distributions (Kolmogorov-Smirnov). Rows
    without a value don't count; a side without any gives NULL.

    Shares are compared as whole numbers, each side's counts times the other
    side's rows, so equal sides are exactly 0 apart.
    """
    columns = DIMENSIONS + NUMERIC
    values = (
        named_people(people, requests)
        .select("dataset", F.inline(F.array(*map(_field, columns))))
        .where("text_value IS NOT NULL OR (number_value IS NOT NULL AND NOT isnan(number_value))")
        .groupBy("dataset", "field", "text_value", "number_value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    values = freeze(values)
    sizes = freeze(values.groupBy("dataset", "field").agg(F.sum("n").alias("size")))
    of = lambda side: sizes.select(F.col("dataset").alias(f"{side}_dataset"), "field", F.col("size").alias(f"n_{side}"))
    grid = requests.select("pair_id", *PAIR, F.explode(F.array(*map(F.lit, columns))).alias("field"))
    grid = grid.join(of("left"), ["left_dataset", "field"], "left").join(of("right"), ["right_dataset", "field"], "left")

    whole = lambda c: F.col(c).cast("decimal(19,0)")
    both = maybe_broadcast(grid.where("n_left > 0 AND n_right > 0").select(*PAIR, "field", "n_left", "n_right").distinct())
    excess = F.sum(F.when(F.col("side") == LEFT, whole("n") * whole("n_right")).otherwise(-whole("n") * whole("n_left")))
    gaps = (
        values.join(_sides(requests), "dataset")
        .join(both, [*PAIR, "field"])
        .groupBy(*PAIR, "field", "text_value", "number_value")
        .agg(excess.cast("decimal(38,0)").alias("excess"))
    )
    gaps = freeze(gaps)
    text = gaps.where("text_value IS NOT NULL").groupBy(*PAIR, "field").agg((F.sum(F.abs("excess").cast("double")) / 2).alias("gap"))
    steps = running_total(gaps.where("number_value IS NOT NULL"), [*PAIR, "field"], ["number_value"], weight="excess")
    number = steps.groupBy(*PAIR, "field").agg(F.max(F.abs("_cum")).cast("double").alias("gap"))
    size = lambda side: F.coalesce(f"n_{side}", F.lit(0)).cast("long").alias(f"n_{side}")
    share = F.coalesce("gap", F.lit(0.0)) / (F.col("n_left").cast("double") * F.col("n_right"))
    return grid.join(text.unionAll(number), [*PAIR, "field"], "left").select(
        "pair_id",
        F.col("field").alias("column_name"),
        size("left"),
        size("right"),
        F.when((F.col("n_left") > 0) & (F.col("n_right") > 0), share).alias("distance"),
    )


def reconcile_datasets(people: DataFrame, requests: DataFrame) -> DataFrame:
    """Every value that only one side of a comparison has, person by person.

    People are matched by identifier. Someone whom only one side has gives a
    single row with the identifier itself; of all others, each field's values
    are compared as sets, NULL being a value too. Rows without an identifier
    are left out.

    Values are made distinct before they are matched, so neither repeated rows
    nor an identifier on very many rows burden a task.
    """
    sides = _sides(requests)
    rows = named_people(people, requests).where("aadhaar_id IS NOT NULL")
    found = F.bit_or("side").alias("found")
    persons = freeze(
        rows.select("dataset", "aadhaar_id").distinct().join(sides, "dataset").groupBy(*PAIR, "aadhaar_id").agg(found)
    )
    alone = persons.where(F.col("found") != LEFT | RIGHT).select(
        *PAIR, "aadhaar_id", F.lit("aadhaar_id").alias("field"), F.col("aadhaar_id").alias("text_value"),
        F.lit(None).cast("double").alias("number_value"), "found",
    )
    shared = persons.where(F.col("found") == LEFT | RIGHT).select(*PAIR, "aadhaar_id")
    others = [f for f in PERSON_FIELDS if f != "aadhaar_id"]
    cells = (
        rows.join(shared.select("aadhaar_id").distinct(), "aadhaar_id", "left_semi")
        .select("dataset", "aadhaar_id", F.inline(F.array(*map(_field, others))))
        .distinct()
    )
    differing = (
        cells.join(sides, "dataset")
        .groupBy(*PAIR, "aadhaar_id", "field", "text_value", "number_value")
        .agg(found)
        .where(F.col("found") != LEFT | RIGHT)
        .join(shared, [*PAIR, "aadhaar_id"], "left_semi")
        .select(*alone.columns)
    )
    return requests.select("pair_id", *PAIR).join(alone.unionAll(differing), PAIR).select(
        "pair_id", "aadhaar_id", "field", F.when(F.col("found") == LEFT, "left").otherwise("right").alias("side"),
        "text_value", "number_value",
    )
