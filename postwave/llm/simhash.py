"""SimHash near-duplicate groups from an inverted index over positional bytes."""

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postwave.operators.components import connected_components
from postwave.llm.text import text_slices
from postwave.sources.workspace import fresh_dir, written

HASH_SEED = 42
BYTES = 8
LONG_LIST = 64


def _fingerprint(text: str, shingle: int) -> int:
    words = text.encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(min(shingle, len(words)))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(HASH_SEED)), np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, BYTES), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """64-bit SimHash of each whole text, as a signed long.

    Words are runs without ASCII white space, with A-Z in lower case; a bit is
    set where it is set in over half of the hashes of the ``shingle``-word runs
    (repeats count).  Texts with fewer words hash as one run; null, empty and
    blank texts get zero.
    """
    @F.arrow_udf("long")
    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in text_slices(batch):
                yield pa.array([_fingerprint(text, shingle) for text in texts], pa.int64())
    return fingerprints(text)


def _linked(prints: DataFrame, distance: int, long_list: int) -> DataFrame:
    """Links ``a, b`` that join all distinct fingerprints within ``distance`` bits (at most 2).

    Two such fingerprints differ in at most two of their eight bytes, so of the
    four pairs of neighbouring bytes at least two are equal.  Each fingerprint is
    therefore posted under the values of every choice of two pairs, and any two
    to be linked meet in a list.  Lists of up to ``long_list`` fingerprints are
    compared pairwise: shared bytes are tallied, pairs with fewer than the
    guaranteed six are dropped, and the differing bits of the rest are counted.

    A longer list is not compared pairwise.  Two fingerprints differ in at most
    two bits exactly if some value lies within one bit of both, so each one is
    posted again under itself and its one-bit neighbours, and everything posted
    under one value is tied together by a link to the list's smallest member.
    This gives the same components with links in proportion to the list.
    """
    pair = [F.shiftrightunsigned("print", 16 * i).bitwiseAND(0xFFFF) for i in range(BYTES // 2)]
    lists = [F.struct(F.lit(n).alias("places"), (pair[i] * 65536 + pair[j]).alias("bytes"))
             for n, (i, j) in enumerate(combinations(range(BYTES // 2), 2))]
    posted = prints.select("print", F.inline(F.array(*lists)))
    sizes = posted.groupBy("places", "bytes").agg(F.count("*").alias("size")).where("size > 1")
    short = sizes.where(F.col("size") <= long_list).select("places", "bytes")
    long = sizes.where(F.col("size") > long_list).select("places", "bytes")

    listed = posted.join(short, ["places", "bytes"])
    differ = F.col("a").bitwiseXOR(F.col("b"))
    shared = sum(F.when(F.shiftrightunsigned(differ, 8 * i).bitwiseAND(0xFF) == 0, 1).otherwise(0)
                 for i in range(BYTES))
    near = (listed.withColumnRenamed("print", "a").join(listed.withColumnRenamed("print", "b"), ["places", "bytes"])
            .where("a < b").where(shared >= BYTES - distance).where(F.bit_count(differ) <= distance)
            .select("a", "b"))
    flips = F.array(F.lit(0).cast("long"), *(F.shiftleft(F.lit(1).cast("long"), i) for i in range(64)))
    dense = posted.join(long, ["places", "bytes"]).select("print").distinct()
    around = (dense.select("print", F.explode(flips).alias("flip"))
              .select("print", F.col("flip").bitwiseXOR(F.col("print")).alias("middle")))
    if distance < 2:
        tied = around.join(dense.toDF("middle"), "middle").selectExpr("print AS a", "middle AS b")
        return near.union(tied.where("a < b").where(F.lit(distance > 0)))
    firsts = around.groupBy("middle").agg(F.min("print").alias("a"), F.count("*").alias("n")).where("n > 1")
    return near.union(around.join(firsts, "middle").selectExpr("a", "print AS b").where("a < b"))


def near_duplicate_groups(documents: DataFrame, shingle: int = 3, distance: int = 2,
                          long_list: int = LONG_LIST) -> DataFrame:
    """Group documents whose fingerprints are joined by steps of up to ``distance`` (0 to 2) bits.

    Takes ``doc_id`` and ``text`` and returns one row per input row:
    ``doc_id, print, component_id``, where ``component_id`` is the smallest
    ``doc_id`` of the group.  Null ids take part but never name a group (one of
    null ids only has a null name).  Blank texts share the fingerprint zero and
    so form a group.
    """
    if distance not in (0, 1, 2):
        raise ValueError("distance must be 0, 1 or 2")
    spark = documents.sparkSession
    prints = written(spark, documents.select("doc_id", fingerprint(F.col("text"), shingle).alias("print")),
                     fresh_dir(spark, "fingerprints"))
    distinct = prints.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(_linked(distinct.select("print"), distance, long_list))
    rooted = (distinct.join(roots.withColumnRenamed("node", "print"), "print", "left")
              .select("print", "first_id", F.coalesce("root", "print").alias("root")))
    names = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(rooted.join(names, "root").select("print", "component_id"), "print").select(
        "doc_id", "print", "component_id")


def group_report(documents: DataFrame) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and group of every document."""
    digits = F.lpad(F.lower(F.hex("print")), 16, "0")
    return near_duplicate_groups(documents).select("doc_id", digits.alias("fingerprint"), "component_id")


def drop_near_duplicates(documents: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest id.

    Of rows that repeat that id one stays.  Rows without an id all stay, as
    nothing says which of them a group keeps.  Columns stay as they are.
    """
    groups = near_duplicate_groups(documents, shingle, distance)
    kept = groups.where("doc_id = component_id").select("doc_id").distinct()
    return (documents.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
            .union(documents.where("doc_id IS NULL")).select(documents.columns))
