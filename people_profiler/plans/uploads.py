"""How each upload compares with what came before it.

Uploads are taken in ingest order (``uploaded_at``, then ``upload_id``). Both
questions need a running total over that order; it is taken over counts per
upload, and spread over ranges, so neither a bulk upload nor a value or line
that nearly every upload has ends up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from people_profiler.functions.bands import band_index, band_label
from people_profiler.operators.ranking import SUM, running_aggregates
from people_profiler.schema import DIMENSIONS

UPLOAD = ["uploaded_at", "upload_id"]


def upload_shift(typed_lines: DataFrame) -> DataFrame:
    """How each upload shifts its dataset's make-up: ``upload_id, topic,
    dimension, value, n_new, n_before, pct_new, pct_before``.

    One row per value that the upload has in each dimension (gender,
    occupation, category, state and age band), null being a value. The numbers
    compare its rows with all rows of earlier uploads to the dataset;
    ``pct_before`` is null for the first upload.
    """
    values = [F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in DIMENSIONS]
    values.append(F.struct(F.lit("age_band").alias("dimension"), band_label(band_index("age")).alias("value")))
    rows = typed_lines.groupBy("topic", *UPLOAD, *DIMENSIONS, "age").agg(F.count(F.lit(1)).alias("n"))
    new = (
        rows.select("topic", *UPLOAD, "n", F.inline(F.array(*values)))
        .groupBy("topic", *UPLOAD, "dimension", "value")
        .agg(F.sum("n").alias("n_new"))
    )
    seen = running_aggregates(new, ["topic", "dimension", "value"], UPLOAD, {"n_until": ("n_new", SUM)})
    sizes = rows.groupBy("topic", *UPLOAD).agg(F.sum("n").alias("rows_new"))
    sizes = running_aggregates(sizes, ["topic"], UPLOAD, {"rows_until": ("rows_new", SUM)}).drop("uploaded_at")
    n_before, rows_before = F.col("n_until") - F.col("n_new"), F.col("rows_until") - F.col("rows_new")
    return seen.join(sizes, ["topic", "upload_id"]).select(
        "upload_id",
        "topic",
        "dimension",
        "value",
        "n_new",
        n_before.alias("n_before"),
        (100.0 * F.col("n_new") / F.col("rows_new")).alias("pct_new"),
        F.when(rows_before > 0, 100.0 * n_before / F.nullif(rows_before, F.lit(0))).alias("pct_before"),
    )


def reuploaded_content(decided: DataFrame, stored: DataFrame) -> DataFrame:
    """How much of each upload its owner had uploaded before: ``upload_id,
    topic, n_lines, n_seen_before, n_repeated, n_new`` per accepted upload.

    ``decided`` has the uploads with their owners, ``stored`` the accepted
    lines. A line counts as seen before if an earlier upload of the owner, to
    any dataset, has the same text, and as repeated if only an earlier line of
    the same upload has it. Blank lines don't count.
    """
    accepted = decided.where("accepted").select("upload_id", "owner_id", "topic")
    lines = stored.where(~F.col("value").rlike(r"^\s*$")).select(*UPLOAD, F.sha2("value", 256).alias("text"))
    counts = lines.groupBy(*UPLOAD, "text").agg(F.count(F.lit(1)).alias("n")).join(accepted.drop("topic"), "upload_id")
    uses = running_aggregates(counts.withColumn("one", F.lit(1)), ["owner_id", "text"], UPLOAD, {"uploads": ("one", SUM)})
    first = F.col("uploads") == 1
    per_upload = uses.groupBy("upload_id").agg(
        F.sum("n").alias("n_lines"),
        F.sum(F.when(~first, F.col("n")).otherwise(0)).alias("n_seen_before"),
        F.sum(F.when(first, F.col("n") - 1).otherwise(0)).alias("n_repeated"),
        F.count(F.when(first, 1)).alias("n_new"),
    )
    counted = ["n_lines", "n_seen_before", "n_repeated", "n_new"]
    return accepted.join(per_upload, "upload_id", "left").select(
        "upload_id", "topic", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counted]
    )
