"""Whether a report request computes, reuses or cannot find a report, and
whether a reused report is stale.

Rules, per dataset with requests taken in order of (requested_at,
request_id):

* a report is made at the accepted create's upload time and at every
  request that computes;
* a request is 'missing' when no accepted upload of the dataset is at or
  before it, 'compute' when it asks for a reload or no report was made
  before it, and 'reuse' otherwise;
* a reused report is stale when an accepted upload arrived after the report
  and at or before the request.

Everything is expressed with running maxima over one time-ordered stream of
upload and request events, so no dataset is processed by a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from people_profiler.functions.names import topic_name
from people_profiler.operators.ranking import MAX, running_aggregates
from people_profiler.runtime import null_safe_join


def report_staleness(requests: DataFrame, decided_uploads: DataFrame) -> DataFrame:
    """request_id, topic, action, report_at, stale.

    ``decided_uploads`` has topic, kind, uploaded_at and accepted per upload
    (see ``sources.topics.decide_uploads``)."""
    acc = decided_uploads.where("accepted")
    uploads = acc.select(
        "topic",
        F.col("uploaded_at").alias("_t"),
        F.lit(0).alias("_ord"),
        F.col("upload_id").cast("long").alias("_id"),
        F.col("uploaded_at").alias("_up"),
        F.when(F.col("kind") == "create", F.col("uploaded_at")).alias("_create"),
        F.lit(None).cast("long").alias("request_id"),
        F.lit(None).cast("boolean").alias("reload"),
    )
    reqs = requests.select(
        topic_name("owner_id", "table_name").alias("topic"),
        F.col("requested_at").alias("_t"),
        F.lit(1).alias("_ord"),
        F.col("request_id").cast("long").alias("_id"),
        F.lit(None).cast("timestamp").alias("_up"),
        F.lit(None).cast("timestamp").alias("_create"),
        F.col("request_id").cast("long").alias("request_id"),
        "reload",
    )
    # Uploads at the same instant as a request come first: "at or before".
    events = running_aggregates(
        uploads.unionByName(reqs),
        ["topic"],
        ["_t", "_ord", "_id"],
        {"last_up": ("_up", MAX), "create_at": ("_create", MAX)},
    ).where(F.col("_ord") == 1)
    missing = F.col("last_up").isNull()
    events = events.withColumn("_nonmiss", ~missing)
    # The first request that finds data computes when no create preceded it.
    first = (
        events.where("_nonmiss")
        .groupBy("topic")
        .agg(F.min(F.struct("_t", "_id", "create_at")).alias("_first"))
        .select(
            "topic",
            F.col("_first._t").alias("_first_t"),
            F.col("_first._id").alias("_first_id"),
            F.col("_first.create_at").isNull().alias("_first_computes"),
        )
    )
    with_first = null_safe_join(events, first, ["topic"], "left")
    reload_time = F.when(F.col("_nonmiss") & F.col("reload"), F.col("_t"))
    ran = running_aggregates(
        with_first.withColumn("_reload_t", reload_time),
        ["topic"],
        ["_t", "_id"],
        {"last_reload": ("_reload_t", MAX)},
    )
    is_first = (F.col("_t") == F.col("_first_t")) & (F.col("_id") == F.col("_first_id"))
    after_first = (F.col("_t") > F.col("_first_t")) | is_first | (
        (F.col("_t") == F.col("_first_t")) & (F.col("_id") > F.col("_first_id"))
    )
    computes = F.col("_nonmiss") & (F.col("reload") | (is_first & F.col("_first_computes")))
    last_compute = F.greatest(
        F.col("last_reload"), F.when(F.col("_first_computes") & after_first, F.col("_first_t"))
    )
    action = F.when(~F.col("_nonmiss"), F.lit("missing")).when(computes, F.lit("compute")).otherwise(F.lit("reuse"))
    staged = ran.withColumn("action", action).withColumn(
        "report_at",
        F.when(F.col("action") == "missing", F.lit(None).cast("timestamp"))
        .when(F.col("action") == "compute", F.col("_t"))
        .otherwise(F.greatest(F.col("create_at"), last_compute)),
    )
    stale = (F.col("action") == "reuse") & (F.col("last_up") > F.col("report_at"))
    return staged.select(
        "request_id", "topic", "action", "report_at", F.coalesce(stale, F.lit(False)).alias("stale")
    )
