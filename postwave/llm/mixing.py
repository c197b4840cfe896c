"""Mix the documents of several sources so that every stretch keeps the target weights."""

from math import gcd

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

REST = "(rest)"              # stream of null sources and of sources without any weight
PERIOD = 1000
MOST_SLOTS = 10_000
OWN_SHARE = 0.01             # least share of a source that has a stream to itself
CHUNK_ROWS = 20_000
BLOCK_CHARS = 100_000


def timetable(spark: SparkSession, weights: dict[str, int]) -> DataFrame:
    """One period of the schedule: ``stream, weight, turn, slot``.

    A period has as many slots as the weights sum to, and a source gets as many
    of them as its weight.  Its *n*-th block is released at slot
    ``floor(n * period / weight)`` and due by ``ceil((n + 1) * period / weight)``;
    each slot goes to the released block that is due first.  As the weights fill
    the period exactly, every block meets its deadline, so a source is never a
    whole block ahead of or behind its share.
    """
    period = sum(weights.values())
    if min(weights.values()) < 1 or period > MOST_SLOTS:
        raise ValueError(f"weights must be positive and sum to at most {MOST_SLOTS}")
    streams = F.array(*(F.struct(F.lit(s).alias("stream"), F.lit(w).alias("weight")) for s, w in weights.items()))
    # The fold keeps how many blocks each stream has placed, and the stream number of each slot.
    order = F.expr(f"""
        aggregate(sequence(0, {period - 1}),
            named_struct('placed', transform(streams, s -> 0), 'picks', slice(array(0), 1, 0)),
            (state, slot) -> transform(
                array(array_min(transform(streams, (s, i) -> IF(
                    state.placed[i] < s.weight AND state.placed[i] * {period} DIV s.weight <= slot,
                    named_struct('due', ((state.placed[i] + 1) * {period} + s.weight - 1) DIV s.weight, 'i', i),
                    NULL))).i),
                pick -> named_struct(
                    'placed', transform(state.placed, (n, i) -> n + IF(i = pick, 1, 0)),
                    'picks', concat(state.picks, array(pick))))[0],
            state -> state.picks)""")
    return (spark.range(1).select(streams.alias("streams"))
            .select("streams", F.posexplode(order).alias("slot", "pick"))
            .select(F.col("streams")[F.col("pick")].alias("s"), "slot")
            .select("s.stream", "s.weight", "slot")
            .withColumn("turn", F.row_number().over(Window.partitionBy("stream").orderBy("slot")) - 1))


def _shared_stream(count: Column) -> Column:
    """Stream of the small sources with about ``count`` documents (up to 1.5 times as many as the smallest)."""
    return F.format_string("(small sources %d)", F.floor(2 * F.log2(count)))


def tempered_weights(documents: DataFrame, power: float = 0.5) -> dict[str, int]:
    """Target weights in proportion to each source's document count to the ``power``.

    Powers under 1 raise small sources.  Sources with a share of at least
    ``OWN_SHARE`` get weights of their own.  The others share streams with
    sources of about their size, and such a stream weighs as much as its sources
    together, so the number of streams stays small however many sources there
    are.  Null counts as one source, ``REST``.
    """
    source = F.coalesce("source", F.lit(REST)).alias("source")
    # Whole numbers, so that sums do not depend on the order of rows.
    counts = documents.groupBy(source).count().withColumn("raised", F.round(1000 * F.pow("count", F.lit(power))).cast("long"))
    total = counts.agg(F.sum("raised")).first()[0] or 0
    own = (F.col("raised") >= OWN_SHARE * total) | (F.col("source") == REST)
    streams = (counts.groupBy(F.when(own, F.col("source")).otherwise(_shared_stream(F.col("count"))).alias("stream"))
               .agg(F.sum("raised").alias("raised")).orderBy(F.desc("raised"), "stream").collect())
    return {r["stream"]: max(1, round(PERIOD * r["raised"] / total)) for r in streams}


def _placed(rows: DataFrame, by: str, chunks: int) -> DataFrame:
    """Add ``start``: the sizes of all rows of the same ``by`` with a smaller ``place``, a number from 0 to 1.

    Sums run over ``chunks`` stretches of places first and then inside each, so no
    task needs all rows of a large source.
    """
    rows = rows.withColumn("chunk", F.least(F.floor(F.col("place") * chunks), F.lit(chunks - 1)))
    totals = rows.groupBy(by, "chunk").agg(F.sum("size").alias("total"))
    earlier = Window.partitionBy(by).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    begins = totals.select(by, "chunk", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("begin"))
    inside = (Window.partitionBy(by, "chunk").orderBy("place", "draw", "row.doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    return (rows.join(begins, [by, "chunk"])
            .withColumn("start", F.col("begin") + F.coalesce(F.sum("size").over(inside), F.lit(0)))
            .drop("chunk", "begin"))


def mix(documents: DataFrame, weights: dict[str, int], size: Column | None = None,
        block: int = BLOCK_CHARS) -> DataFrame:
    """Schedule every document so that sources interleave by their weights.

    Each source's documents, in a fixed random order, form blocks of ``block``
    characters (or whatever ``size`` counts; a document belongs to the block in
    which it starts).  Blocks take the slots of the repeated :func:`timetable`.
    Returns all rows and columns plus a struct ``mix``: the ``stream``, ``number``
    of the block, its ``release``, ``due`` and ``slot``, and the document's
    ``start`` in its stream.  Sorting by ``mix.slot, mix.start`` gives the mixture.

    Small sources go to the streams that :func:`tempered_weights` made for them.
    There all of them advance at the same pace: wherever the stream stands, each
    has had the same share of its documents, to less than a block.  Other sources
    without a weight and null sources share the stream ``REST``, of weight 1
    unless given.  A source that runs out leaves its slots empty, and the others
    keep their relative shares; no document is dropped or repeated.  A column named
    ``mix`` is replaced.
    """
    weights = {REST: 1} | weights
    common = gcd(*weights.values())
    weights = {s: w // common for s, w in weights.items()}
    period = sum(weights.values())
    chunks = max(1, documents.count() // CHUNK_ROWS)
    size = F.coalesce(size if size is not None else F.length("text"), F.lit(0)).cast("long")
    names = [s for s in weights if s != REST]
    draw = F.xxhash64("doc_id")
    packed = documents.select(
        F.struct(*(c for c in documents.columns if c != "mix")).alias("row"), size.alias("size"), "source",
        F.when(F.col("source").isin(names), F.col("source")).alias("stream"), draw.alias("draw"),
        (F.pmod(draw, F.lit(1 << 40)) / (1 << 40)).alias("place"))
    if any(s.startswith("(small sources ") for s in names):
        # By source and part, so that no task gets all documents of a large source.
        part = F.floor(F.col("place") * chunks)
        counts = packed.where("source IS NOT NULL").groupBy("source", part.alias("part")).count()
        shared = _shared_stream(F.sum("count").over(Window.partitionBy("source")))
        sizes = counts.select("source", "part", shared.alias("shared"))
        packed = (packed.withColumn("part", part).join(sizes, ["source", "part"], "left").drop("part")
                  .withColumn("small", F.col("stream").isNull() & F.col("shared").isin(names)))
        small = _placed(packed.where("small").withColumn("stream", F.col("shared")), "source", chunks)
        whole = packed.where("small").groupBy("source").agg(F.sum("size").alias("whole"))
        pace = F.coalesce(F.try_divide(F.col("start") + F.col("size") / 2, "whole"), F.lit(0.0))
        small = small.join(whole, "source").withColumn("place", pace)
        columns = ["row", "size", "source", "stream", "draw", "place"]
        packed = packed.where("NOT coalesce(small, false)").select(columns).union(small.select(columns))
    packed = packed.withColumn("stream", F.coalesce("stream", F.lit(REST)))
    placed = _placed(packed, "stream", chunks).withColumn("number", F.expr(f"start DIV {block}"))

    slots = F.broadcast(timetable(documents.sparkSession, weights))      # at most MOST_SLOTS rows
    weight = F.create_map(*(F.lit(x) for pair in weights.items() for x in pair))[F.col("stream")]
    scheduled = placed.withColumn("turn", F.col("number") % weight).join(slots, ["stream", "turn"])
    return scheduled.select("row.*", F.struct(
        "stream", "number",
        F.expr(f"number * {period} DIV weight").alias("release"),
        F.expr(f"((number + 1) * {period} + weight - 1) DIV weight").alias("due"),
        F.expr(f"number DIV weight * {period} + slot").alias("slot"), "start").alias("mix"))


def schedule(documents: DataFrame) -> DataFrame:
    """Block, release, deadline and slot of every document under tempered weights."""
    narrow = documents.select("doc_id", "source", F.length("text").alias("chars"))
    return mix(narrow, tempered_weights(narrow), F.col("chars")).select("doc_id", "source", "mix.*")
