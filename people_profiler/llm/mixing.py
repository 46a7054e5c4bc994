"""Mixing sources of documents to target weights.

Each source's documents stand in a random but repeatable order and form one
line of words; a target above the source's size runs round that line again.
The part taken of each line is cut into blocks. A splitting tree deals the
blocks out to the output shards: every node halves its blocks, and how many of
each source go left is drawn from the multivariate hypergeometric
distribution, so each shard is a fair sample of the mix while the totals stay
exact. A shard then takes its own run of blocks from every source and orders
its documents at random.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from people_profiler.llm.storage import stored
from people_profiler.operators.ranking import running_total
from people_profiler.runtime import maybe_broadcast, shuffle_partitions

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most: float) -> DataFrame:
    """Add ``target`` to ``source, source_size``: the words to take.

    Sources in code-point order, null last, weigh ``weights`` in turn and
    share the sum of all sizes. No target exceeds ``most`` times its source;
    what is over is shared out again by weight.
    """
    # One row per source.
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(ordered) - 1) % len(weights) + 1
    limited = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), turn)).withColumn(
        "limit", F.col("source_size") * float(most)
    )
    # Taking sources by limit per weight, `level` is what a unit of weight gets
    # if all sources before are at their limit; the highest level is reached.
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, rest = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    every = Window.partitionBy()
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    return (
        limited.withColumn("level", left / F.sum("weight").over(rest))
        .withColumn("level", F.max("level").over(every))
        .select("source", "source_size", F.least("limit", F.col("weight") * F.col("level")).alias("target"))
    )


def _chance(*parts: Column) -> Column:
    """A repeatable number in [0, 1) that depends on ``parts``."""
    return F.pmod(F.xxhash64(*parts), F.lit(2**40)) / float(2**40)


def _drawn_left(seed: int, level: int) -> Column:
    """How many blocks of each source go left from a node with ``counts``.

    The sources draw one after another: each block goes left with the chance
    (places left) / (blocks left), which makes the numbers multivariate
    hypergeometric.
    """
    none = F.array().cast("array<bigint>")

    def deal_block(state: Column, _: Column) -> Column:
        chance = _chance(F.lit(seed), F.lit(level), F.col("shard"), state["blocks"])
        goes_left = (chance * state["blocks"] < state["places"]).cast("long")
        return F.struct((state["blocks"] - 1).alias("blocks"), (state["places"] - goes_left).alias("places"))

    def deal_source(state: Column, n: Column) -> Column:
        start = F.struct(state["blocks"].alias("blocks"), state["places"].alias("places"))
        after = F.reduce(F.when(n > 0, F.sequence(F.lit(1).cast("long"), n)).otherwise(none), start, deal_block)
        return F.struct(
            after["blocks"].alias("blocks"),
            after["places"].alias("places"),
            F.concat(state["left"], F.array(state["places"] - after["places"])).alias("left"),
        )

    total = F.reduce("counts", F.lit(0).cast("long"), lambda a, b: a + b)
    start = F.struct(total.alias("blocks"), F.shiftright(total, 1).alias("places"), none.alias("left"))
    return F.reduce("counts", start, deal_source)["left"]


def split_blocks(blocks: DataFrame, depth: int, seed: int) -> DataFrame:
    """Deal ``source_no, blocks`` out to ``2 ** depth`` shards by the tree:
    ``shard, counts`` with the blocks of each source, by source_no."""
    sources = F.sort_array(F.collect_list(F.struct("source_no", "blocks")))
    nodes = blocks.groupBy().agg(F.transform(sources, lambda x: x["blocks"]).alias("counts"))
    nodes = nodes.withColumn("shard", F.lit(0).cast("long"))
    for level in range(depth):
        right = F.zip_with("counts", "left", lambda n, m: n - m)
        nodes = (
            nodes.withColumn("left", _drawn_left(seed, level))
            .withColumn("side", F.explode(F.array(F.lit(0), F.lit(1))))
            .select(
                F.when(F.col("side") == 0, F.col("left")).otherwise(right).alias("counts"),
                (F.col("shard") * 2 + F.col("side")).alias("shard"),
            )
        )
    return nodes


def mix(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    most: float = 3,
    shard_depth: int = 4,
    blocks_per_shard: int = 64,
    seed: int = 7,
) -> DataFrame:
    """What the mix takes of every document, one row each: ``doc_id, version,
    size, source_size, target, taken, copies``.

    ``size`` counts words, ``taken`` the words taken over all ``copies``
    (``words, shard, place``: a copy holds the document's first ``words``
    words; ``place`` orders a shard). Only the last document of a source's
    target is cut. The words taken of a source equal its target, rounded.

    Null and empty texts have size 0 and are never taken; rows without source
    form a source of their own, the last. Repeated rows are taken each for
    itself. ``version``, a hash of the text, tells rows that share an id
    apart. The same rows and seed give the same mix, however they are stored.
    Further columns are ignored.
    """
    narrow = stored(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.col("source").cast("string").alias("source"),
            F.xxhash64("text").alias("version"),
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        ).withColumn("turn", F.xxhash64(F.lit(seed), "doc_id", "version")),
        "document-sizes",
    )
    sizes = narrow.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(
        source_targets(sizes, weights, most)
        .withColumn("quota", F.least(F.round("target").cast("long"), F.floor(F.col("source_size") * float(most))))
        .withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))),
        "source-targets",
    )
    total = targets.agg(F.sum("quota")).first()[0] or 0
    block = max(1, math.ceil(total / (2**shard_depth * blocks_per_shard)))
    dealt = split_blocks(
        targets.select("source_no", F.ceil(F.col("quota") / block).alias("blocks")), shard_depth, seed
    ).select("shard", F.posexplode("counts").alias("source_at", "blocks"))
    # The last block of each shard in its source's line of blocks.
    ends = dealt.withColumn(
        "end", F.sum("blocks").over(Window.partitionBy("source_at").orderBy("shard"))
    ).groupBy((F.col("source_at") + 1).alias("source_no")).agg(F.sort_array(F.collect_list("end")).alias("ends"))
    sources = stored(
        targets.join(ends, "source_no").select(F.col("source").alias("of_source"), "source_size", "target", "quota", "ends"),
        "source-shards",
    )
    line = running_total(narrow, ["source"], ["turn", "doc_id", "version"], weight="size", total_col="_total")
    before = F.col("_cum") - F.col("size")

    def copy(lap: int) -> Column:
        start = before + F.lit(lap) * F.col("source_size")
        shard = F.size(F.filter("ends", lambda end: end <= F.floor(start / block)))
        return F.struct(
            F.greatest(F.lit(0), F.least("size", F.col("quota") - start)).cast("long").alias("words"),
            shard.alias("shard"),
            F.xxhash64(F.lit(seed + lap + 1), "doc_id", "version").alias("place"),
        )

    return (
        line.join(maybe_broadcast(sources), F.col("source").eqNullSafe(F.col("of_source")))
        .withColumn("copies", F.filter(F.array(*map(copy, range(math.ceil(most)))), lambda c: c["words"] > 0))
        .select(
            "doc_id",
            "version",
            "size",
            "source_size",
            "target",
            F.reduce("copies", F.lit(0).cast("long"), lambda n, c: n + c["words"]).alias("taken"),
            "copies",
        )
    )


def mixture(docs: DataFrame, mixed: DataFrame, shard_depth: int = 4) -> DataFrame:
    """The rows of ``docs`` as often as ``mixed`` takes them, whole, with
    their own columns. A copy of which less than half is taken is left out.
    Equal rows are written as one document taken as often as all of them.

    Rows are dealt out to the ``2 ** shard_depth`` shards of ``mixed`` and
    ordered by place. Each shard is a run of as many partitions, so that large
    shards are written by several tasks; no partition holds rows of two shards.
    """
    taken = (
        mixed.select("doc_id", "version", F.explode("copies").alias("copy"), "size")
        .where(F.col("copy.words") * 2 >= F.col("size"))
        .select(F.coalesce("doc_id", F.lit(2**63 - 1)).alias("_id"), F.col("version").alias("_version"), "copy")
    )
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_doc"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("_id"),
        F.xxhash64("text").alias("_version"),
    ).dropDuplicates(["_id", "_version"])
    shards = 2**shard_depth
    slices = math.ceil(shuffle_partitions(docs.sparkSession) / shards)
    # Places are hashes, spread evenly over all longs.
    part = F.floor((F.shiftright("copy.place", 32) + 2**31) * slices / 2**32)
    return (
        rows.join(taken, ["_id", "_version"])
        .repartitionById(shards * slices, (F.col("copy.shard") * slices + part).cast("int"))
        .sortWithinPartitions("copy.place", "_id", "_version")
        .select("_doc.*")
    )
