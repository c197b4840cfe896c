"""Links between documents with nearly the same n-word shingles, from a blocked sparse matrix product.

The matrix has a row for each different set of shingles and a column for each
shingle.  It is dealt out in blocks of columns.  A column with one row adds
nothing to any overlap, so only the others go on; a row that keeps too few of
its entries to reach the threshold with any other row is done.  What is left is
multiplied with its transpose where two rows can reach the threshold at all.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postwave.llm.words import followed, slices, words
from postwave.operators.components import connected_components
from postwave.sources.workspace import fresh_dir, written

BLOCK_ENTRIES = 4_000_000       # matrix entries in a block of columns, which one task holds
FEW_PAIRS = 4                   # pairs for each list entry that are compared at once
CHOSEN = 32                     # rows of a long list that all others are compared with in a turn


def _shingle_sets(texts: pa.Array, shingle: int) -> Iterator[np.ndarray]:
    """Sorted hashes of the different ``shingle``-word runs of each text; fewer words count as one run."""
    found = words(texts)
    runs = [found.hash]
    for after in range(1, shingle):
        runs.append(followed(runs[-1][:-1], found.hash[after:]))
    ends = np.searchsorted(found.text, np.arange(len(texts)), side="right")
    start = 0
    for end in ends:
        size = min(int(end - start), shingle)
        yield np.unique(runs[size - 1][start:end - size + 1]) if size else np.empty(0, np.uint64)
        start = end


def _digest(hashes: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(hashes.tobytes(), digest_size=8).digest(), "little", signed=True)


def shingle_set(text: Column, shingle: int = 4) -> Column:
    """Number of different shingles of a text, and a 64-bit digest of their set, as a struct ``n, row``."""
    kind = pa.struct([("n", pa.int64()), ("row", pa.int64())])

    @F.arrow_udf("n long, row long")
    def sets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            made = [(len(s), _digest(s)) for _, texts in slices(batch) for s in _shingle_sets(texts, shingle)]
            yield pa.array([{"n": n, "row": row} for n, row in made], kind)
    return sets(text)


def _blocks(documents: DataFrame, shingle: int, blocks: int) -> DataFrame:
    """The matrix in blocks of columns: rows of ``block`` with packed entries of about a slice of texts."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in slices(batch.column(0)):
                sets = list(_shingle_sets(texts, shingle))
                column = np.concatenate(sets)
                row = np.repeat(np.array([_digest(s) for s in sets], np.int64), [len(s) for s in sets])
                block = (column % np.uint64(blocks)).astype(np.uint16)
                order = np.argsort(block, kind="stable")
                column, row, block = column[order] >> np.uint64(24), row[order], block[order]
                for first, end in zip(*(np.searchsorted(block, np.unique(block), side) for side in ("left", "right"))):
                    own = row[first:end]
                    runs = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
                    yield pa.RecordBatch.from_pydict({
                        "block": pa.array([int(block[first])], pa.int32()),
                        "rows": [own[runs].tobytes()],
                        "runs": [np.diff(runs, append=len(own)).astype(np.uint32).tobytes()],
                        "high": [(column[first:end] >> np.uint64(8)).astype(np.uint32).tobytes()],
                        "low": [column[first:end].astype(np.uint8).tobytes()]})
    return documents.select("text").mapInArrow(deal, "block int, rows binary, runs binary, high binary, low binary")


def _shared_columns(blocks: DataFrame, count: int) -> DataFrame:
    """Entries ``gram, row`` of the columns that have several rows."""
    def several(table: pa.Table) -> pa.Table:
        def all_of(name: str, kind: type) -> np.ndarray:
            return np.frombuffer(b"".join(table[name].to_pylist()), kind)
        column = all_of("high", np.uint32).astype(np.uint64)
        column <<= np.uint64(8)
        column |= all_of("low", np.uint8)
        order = np.argsort(column)
        column = column[order]
        again = column[1:] == column[:-1]
        keep = np.append(again, False) | np.append(False, again)
        column, order = column[keep], order[keep]
        row = np.repeat(all_of("rows", np.int64), all_of("runs", np.uint32))[order]
        order = np.lexsort((row, column))
        column, row = column[order], row[order]
        fresh = np.append(True, (column[1:] != column[:-1]) | (row[1:] != row[:-1]))[:len(column)]
        column, row = column[fresh], row[fresh]                     # documents with equal sets are one row
        _, at, rows = np.unique(column, return_inverse=True, return_counts=True)
        column, row = column[rows[at] > 1], row[rows[at] > 1]
        gram = column.astype(np.int64) * count + table["block"][0].as_py()
        return pa.table({"gram": gram, "row": row})
    return blocks.groupBy("block").applyInArrow(several, "gram long, row long")


def _reaching(overlap: Column, n: Column, m: Column, percent: int) -> Column:
    return 100 * overlap >= percent * (n + m - overlap)


def _overlapping(pairs: DataFrame, matrix: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs ``a, b`` of rows whose overlap reaches the threshold."""
    a, b = (matrix.select(F.col("row").alias(x), F.col("n").alias(f"n_{x}"), F.col("grams").alias(f"grams_{x}"))
            for x in ("a", "b"))
    overlap = F.size(F.array_intersect("grams_a", "grams_b"))
    return (pairs.join(b, "b").join(a, "a").where(_reaching(overlap, F.col("n_a"), F.col("n_b"), percent))
            .select("a", "b"))


def _links(lists: DataFrame, matrix: DataFrame, percent: int, folder: str) -> DataFrame:
    """Links that join all rows within the threshold, from ``gram, row, n, place`` entries where such rows meet.

    A list of many near copies has too many pairs.  So first ``CHOSEN`` rows of
    each list, others each turn, are compared with all of their list; what they
    link needs no comparing among itself.  Once few pairs of unlinked rows are
    left, or a turn no longer helps, all of them are compared.
    """
    spark = lists.sparkSession
    # Two rows share nothing before the first column in which they meet, so what follows there bounds their overlap.
    left = F.least(F.col("n") - F.col("place"), F.col("n_to") - F.col("place_to"))
    close = _reaching(left, F.col("n"), F.col("n_to"), percent) & (F.col("root") != F.col("root_to"))
    links = spark.createDataFrame([], "a long, b long")
    waiting, before, few, turn = lists.withColumn("root", F.col("row")), float("inf"), 0, 0
    while True:
        # Pairs of a list, less those within one component.
        inside = waiting.groupBy("gram", "root").agg(F.count("*").alias("rows"))
        rows, pairs = (inside.groupBy("gram").agg(F.sum("rows").alias("all"), F.sum(F.col("rows") * F.col("rows")).alias("own"))
                       .where(F.col("all") * F.col("all") > F.col("own"))
                       .agg(F.sum("all"), F.sum(F.col("all").cast("double") * F.col("all") - F.col("own")) / 2).first())
        if not pairs:
            return links
        few = few or FEW_PAIRS * rows                   # in proportion to what there was to compare
        if last := pairs <= few or pairs > 0.9 * before:
            to = waiting
        else:
            draw = F.xxhash64("row", F.lit(turn))
            first = F.min(F.struct(draw, "row", "n", "place", "root")).alias("to")
            to = written(spark, waiting.groupBy("gram", F.pmod(draw, F.lit(CHOSEN))).agg(first).select("gram", "to.*"),
                         f"{folder}/chosen-{turn}")
        to = to.withColumnsRenamed({"row": "row_to", "n": "n_to", "root": "root_to", "place": "place_to"})
        met = waiting.join(to, "gram").where(close)
        pair = [F.least("row", "row_to").alias("a"), F.greatest("row", "row_to").alias("b")]
        met = (met.where("row < row_to") if last else met).select(*pair).distinct()
        found = written(spark, _overlapping(met, matrix, percent), f"{folder}/links-{turn}")
        links = links.union(found)
        if last:
            return links
        roots = connected_components(links).toDF("row", "root_now")
        waiting = (waiting.join(to.select("gram", F.col("row_to").alias("row")), ["gram", "row"], "left_anti")
                   .join(roots, "row", "left")
                   .select("gram", "row", "n", "place", F.coalesce("root_now", "row").alias("root")))
        waiting = written(spark, waiting, f"{folder}/waiting-{turn}")
        before, turn = pairs, turn + 1


def similar_documents(documents: DataFrame, shingle: int = 4, percent: int = 85,
                      block_entries: int = BLOCK_ENTRIES) -> DataFrame:
    """Group documents joined by links of a Jaccard similarity of at least ``percent`` of 100.

    Takes ``doc_id`` and ``text`` and returns one row per input row: ``doc_id,
    n_shingles, component_id``, where ``component_id`` is the smallest ``doc_id``
    of the group.  A document's set holds its different ``shingle``-word runs,
    or all its words as one run if they are fewer.  Null texts and texts without
    words have no shingles and stay alone.  Null ids take part but never name a
    group.  Overlaps are counted on 40 bits or more of each shingle's hash.
    """
    spark, folder = documents.sparkSession, fresh_dir(documents.sparkSession, "jaccard")
    sets = written(spark, documents.select("doc_id", shingle_set(F.col("text"), shingle).alias("s"))
                   .select("doc_id", "s.*"), f"{folder}/sets")
    rows = sets.where("n > 0").groupBy("row").agg(F.max("n").alias("n"), F.min("doc_id").alias("first_id"))
    blocks = min(1 + (sets.agg(F.sum("n")).first()[0] or 0) // block_entries, 1 << 15)
    entries = written(spark, _shared_columns(_blocks(documents, shingle, blocks), blocks), f"{folder}/entries")
    able = (entries.groupBy("row").agg(F.count("*").alias("shared")).join(rows, "row")
            .where(100 * F.col("shared") >= percent * F.col("n")).select("row", "n"))
    entries = entries.join(able, "row")
    commonness = entries.groupBy("gram").agg(F.count("*").alias("in_rows")).where("in_rows > 1")
    # Rows within the threshold share one of their first entries when the rarest columns come first.
    matrix = (entries.join(commonness, "gram").groupBy("row", "n")
              .agg(F.array_sort(F.collect_list(F.struct("in_rows", "gram"))).alias("grams"))
              .select("row", "n", F.col("grams.gram").alias("grams")))
    matrix = written(spark, matrix, f"{folder}/matrix")
    least = F.expr(f"(n * {percent} + 99) DIV 100")
    head = F.slice("grams", F.lit(1), F.greatest(F.size("grams") - least + 1, F.lit(0)).cast("int"))
    lists = matrix.select("row", "n", F.size("grams").alias("size"), F.posexplode(head).alias("at", "gram"))
    lists = lists.select("gram", "row", "n", (F.col("n") - F.col("size") + F.col("at")).alias("place"))
    lists = written(spark, lists, f"{folder}/lists")
    roots = connected_components(_links(lists, matrix, percent, folder))
    named = rows.join(roots.withColumnRenamed("node", "row"), "row", "left").select(
        "row", "first_id", F.coalesce("root", "row").alias("root"))
    names = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = named.join(names, "root").select("row", "component_id")
    alone = F.when(F.col("n") == 0, F.col("doc_id"))
    return sets.join(named, "row", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce(alone, "component_id").alias("component_id"))
