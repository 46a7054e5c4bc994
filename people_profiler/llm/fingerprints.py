"""Fingerprints of documents that can be updated paragraph by paragraph.

A paragraph is hashed to a wide vector, and a document's fingerprint is the
sum of its paragraphs' vectors, each lane modulo a power of two. So the order
of paragraphs does not matter, and inserting or deleting one means adding or
subtracting its vector. Four lanes sum a hash of the whole paragraph and decide
equality; the other lanes sum signs drawn from each pair of neighbouring words,
and the angle between two such vectors tells how alike two texts are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from people_profiler.llm.storage import stored
from people_profiler.operators.ranking import ordinal
from people_profiler.runtime import maybe_broadcast

SIGN_LANES = 128  # modulo 2**32, so that no text's sum of signs wraps
EXACT_LANES = 4  # modulo 2**40
PAIR = 0x0000000100000001
# Documents that meet in one window.
BLOCK = 1024


def fingerprinted(df: DataFrame, text: str, keys: list[str]) -> DataFrame:
    """Fingerprint ``text`` (not null) of each row: ``keys`` and ``lanes``.
    ``keys`` must identify a row. Paragraphs are lines."""
    paragraphs = df.select(*keys, F.explode(F.split(text, "\n", -1)).alias("paragraph")).select(
        *keys,
        F.split("paragraph", " ", -1).alias("words"),
        *[F.pmod(F.xxhash64(F.lit(i), "paragraph"), F.lit(2**40)).alias(f"exact{i}") for i in range(EXACT_LANES)],
    )
    following = F.slice("words", F.lit(2), F.size("words"))
    pairs = paragraphs.select(
        *keys,
        *[f"exact{i}" for i in range(EXACT_LANES)],
        F.posexplode(F.arrays_zip(F.col("words").alias("a"), following.alias("b"))).alias("at", "pair"),
    ).select(
        *keys,
        *[F.when(F.col("at") == 0, F.col(f"exact{i}")).otherwise(F.lit(0).cast("long")).alias(f"exact{i}") for i in range(EXACT_LANES)],
        F.xxhash64("pair").alias("h0"),
        F.xxhash64(F.lit(1), "pair").alias("h1"),
    )
    # A 64-bit sum counts the set bits of two lanes, in its halves.
    ones = [F.sum(F.shiftrightunsigned(h, i).bitwiseAND(F.lit(PAIR))) for h in ("h0", "h1") for i in range(32)]
    sums = pairs.groupBy(*keys).agg(
        F.count("*").alias("n"),
        *[F.sum(f"exact{i}").alias(f"exact{i}") for i in range(EXACT_LANES)],
        *[s.alias(f"ones{i}") for i, s in enumerate(ones)],
    )
    signs = lambda ones: F.pmod(ones * 2 - F.col("n"), F.lit(2**32))
    halves = [F.col(f"ones{i}").bitwiseAND(F.lit(2**32 - 1)) for i in range(64)] + [
        F.shiftrightunsigned(f"ones{i}", 32) for i in range(64)
    ]
    return sums.select(
        *keys,
        F.concat(
            F.transform(F.array(*halves), signs),
            F.array(*[F.pmod(f"exact{i}", F.lit(2**40)) for i in range(EXACT_LANES)]),
        ).alias("lanes"),
    )


def _modulus(lane: Column) -> Column:
    return F.when(lane < SIGN_LANES, F.lit(2**32)).otherwise(F.lit(2**40))


def inserted(lanes: Column, paragraph: Column) -> Column:
    """The fingerprint after adding the paragraphs of another fingerprint."""
    both = F.zip_with(lanes, paragraph, lambda a, b: a + b)
    return F.transform(both, lambda x, i: F.pmod(x, _modulus(i)))


def deleted(lanes: Column, paragraph: Column) -> Column:
    """The fingerprint after removing the paragraphs of another fingerprint."""
    both = F.zip_with(lanes, paragraph, lambda a, b: a - b)
    return F.transform(both, lambda x, i: F.pmod(x, _modulus(i)))


def fingerprint_text(lanes: Column) -> Column:
    """Fixed-width hexadecimal form."""
    digits = F.transform(lanes, lambda x, i: F.lpad(F.hex(x), F.when(i < SIGN_LANES, 8).otherwise(10), F.lit("0")))
    return F.lower(F.array_join(digits, ""))


def likeness(a: Column, b: Column) -> Column:
    """How alike two texts are, 0 to 1, by the cosine of their sign lanes.
    Equal fingerprints give 1."""
    signed = lambda lanes: F.transform(
        F.slice(lanes, 1, SIGN_LANES), lambda x: F.when(x >= 2**31, x - 2**32).otherwise(x).cast("double")
    )
    dot = lambda x, y: F.reduce(F.zip_with(signed(x), signed(y), lambda p, q: p * q), F.lit(0.0), lambda s, v: s + v)
    lengths = F.sqrt(dot(a, a) * dot(b, b))
    cosine = F.when(lengths > 0, dot(a, b) / lengths).otherwise(0.0)
    return F.when(a == b, 1.0).otherwise(F.least(F.lit(1.0), F.greatest(F.lit(0.0), cosine)))


def compare_with_next(docs: DataFrame, replaced_part: int = 4) -> DataFrame:
    """Fingerprint every text and an edited copy of it, and compare.

    The edited copy has its last ``n_chars / replaced_part`` code points
    replaced by the first as many of the next document by ``doc_id`` (after
    the last comes the first). Gives ``doc_id, n_chars, edited_sha256, lanes,
    edited_lanes, near_edited, near_next``.

    Null texts count as empty. Rows without id come last. Rows that share an
    id are ordered by a hash of their text, and equal rows have the same next
    document. Further columns are ignored; an empty table gives no rows.
    """
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce("doc_id", F.lit(2**63 - 1)).cast("long").alias("id"),
        F.xxhash64("text").alias("version"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    places = stored(ordinal(rows.select("id", "version").distinct(), [], ["id", "version"], "place"), "places")
    last = F.lit(((places.count() or 1) - 1) // BLOCK)
    block = F.expr(f"place div {BLOCK}")
    # The first document of a block also closes the block before it.
    before = F.when(block == 0, last).otherwise(block - 1)
    blocks = F.when(F.col("place") % BLOCK == 0, F.array(block, before)).otherwise(F.array(block))
    placed = rows.join(maybe_broadcast(places, 1_000_000), ["id", "version"]).select(
        "doc_id", "text", "place", F.posexplode(blocks).alias("closes", "block")
    )
    in_block = Window.partitionBy("block").orderBy("closes", "place")
    kept = F.char_length("text") - F.expr(f"char_length(text) div {replaced_part}")
    following = F.coalesce(F.lead("text").over(in_block), F.lit(""))
    texts = (
        placed.withColumn("row", F.row_number().over(in_block))
        .withColumn("next_text", following)
        .withColumn("n_chars", F.char_length("text").cast("long"))
        .withColumn(
            "edited",
            F.concat(
                F.substr("text", F.lit(1), kept),
                F.substr("next_text", F.lit(1), F.char_length("text") - kept),
            ),
        )
    )
    keys = ["block", "row", "closes", "doc_id", "n_chars", "edited_sha256"]
    both = texts.withColumn("edited_sha256", F.sha2("edited", 256)).select(
        *keys, F.posexplode(F.array("text", "edited")).alias("is_edited", "content")
    )
    lanes = fingerprinted(both, "content", [*keys, "is_edited"])
    pick = lambda i: F.max(F.when(F.col("is_edited") == i, F.col("lanes")))
    compared = lanes.groupBy(*keys).agg(pick(0).alias("lanes"), pick(1).alias("edited_lanes"))
    compared = compared.withColumn("next_lanes", F.lead("lanes").over(Window.partitionBy("block").orderBy("row")))
    return compared.where("closes = 0").select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        "lanes",
        "edited_lanes",
        likeness(F.col("lanes"), F.col("edited_lanes")).alias("near_edited"),
        likeness(F.col("lanes"), F.col("next_lanes")).alias("near_next"),
    )
