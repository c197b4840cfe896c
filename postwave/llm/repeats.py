"""Passages that repeat across a corpus, found by merging Burrows-Wheeler transforms.

Every window of ``WINDOW`` bytes has an anchor, the first of its ``GRAM``-byte
runs with the smallest hash.  Equal windows have equal anchors, so windows need
comparing only around anchors with more than one surrounding string.  These
strings, each distinct one once, are dealt over shards by anchor.  A shard sorts
its strings in parts and merges the parts' transforms.  An anchor with more
strings than a shard should hold has its windows grouped one by one instead.
"""

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postwave.llm.text import offsets, text_slices
from postwave.sources.workspace import fresh_dir, written

WINDOW = 100
GRAM = 32
PIECE_BYTES = 4_000_000      # texts are scanned in overlapping pieces of this length
REACH = 14                   # windows whose anchors start within so many bytes share all but REACH - 1 bytes
SHARD_STRINGS = 5_000
PARTS = 2
END = 0xFF                   # ends a string; does not occur in UTF-8
PLACE = np.uint64((1 << 24) - 1)
BASE = 0x9FB21C651E98DF25


@functools.cache
def _powers(base: int) -> np.ndarray:
    powers = np.full(PIECE_BYTES, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


def _scan(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """For each run of windows with the same anchor: hashes of anchor and whole run, first window, anchor's place in it, number of windows."""
    hashes, width = data.astype(np.uint64) + np.uint64(7), 1
    while width < GRAM:                                     # each round hashes runs twice as long
        hashes = (hashes[:-width] * np.uint64(0x9E3779B97F4A7C15)) ^ (hashes[width:] + np.uint64(width))
        hashes *= np.uint64(0xD6E8FEB86659FD93)
        hashes ^= hashes >> np.uint64(32)
        width *= 2
    least, width, places = (hashes & ~PLACE) | np.arange(len(hashes), dtype=np.uint64), 1, WINDOW - GRAM + 1
    while width * 2 <= places:
        least, width = np.minimum(least[:-width], least[width:]), width * 2
    least = np.minimum(least[:len(hashes) - places + 1], least[places - width:])
    anchor = (least & PLACE).astype(np.int64)
    first = np.flatnonzero(np.diff(anchor, prepend=-1))
    windows = np.diff(first, append=len(anchor))
    # A run's hash is a polynomial of the hashes in it, taken from running sums.
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * _powers(BASE)[:len(hashes)], out=sums[1:])
    string = (sums[first + windows + places - 1] - sums[first]) * _powers(pow(BASE, -1, 1 << 64))[first]
    return hashes[anchor[first]].view(np.int64), string.view(np.int64), first, anchor[first] - first, windows


def _runs(text: bytes) -> Iterator[tuple[np.ndarray, ...]]:
    step = PIECE_BYTES - WINDOW + 1
    for at in range(0, len(text) - WINDOW + 1, step):
        keys, strings, first, *shape = _scan(np.frombuffer(text, np.uint8, min(PIECE_BYTES, len(text) - at), at))
        yield keys, strings, first + at, *shape


def anchor_keys(documents: DataFrame) -> DataFrame:
    """``key`` of every run, as in :func:`anchored_strings`."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(0)):
                found = [run[0] for text in texts for run in _runs(text.encode())]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found))], ["key"])
    return documents.where("doc_id IS NOT NULL").select("text").mapInArrow(scan, "key long")


def anchored_strings(documents: DataFrame) -> DataFrame:
    """``doc_id, key, string, begin, anchor, windows``: where each anchor's run of windows is, and a hash of its bytes."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in text_slices(batch.column(1)):
                ids, found = [], []
                for number, text in enumerate(texts, done):
                    for run in _runs(text.encode()):
                        ids.append(np.full(len(run[0]), number))
                        found.append(run)
                done += len(texts)
                if found:
                    keys, strings, begin, anchor, windows = (np.concatenate(x) for x in zip(*found))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(np.concatenate(ids))), pa.array(keys),
                         pa.array(strings), pa.array(begin), pa.array(anchor.astype(np.int32)),
                         pa.array(windows.astype(np.int32))], ["doc_id", "key", "string", "begin", "anchor", "windows"])
    return documents.where("doc_id IS NOT NULL").select("doc_id", "text").mapInArrow(
        scan, "doc_id long, key long, string long, begin long, anchor int, windows int")


def _transform(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Order of all rotations of the strings by their first ``WINDOW`` bytes or more, and the four bytes before each."""
    data = np.frombuffer(bytes([END]).join([*strings, b""]), np.uint8)
    sizes = np.array([len(s) + 1 for s in strings])
    start, size = np.repeat(offsets(sizes)[:-1], sizes), np.repeat(sizes, sizes)
    within = np.arange(len(data)) - start
    rank, width = data.astype(np.uint64), 1
    while width < 8:                                        # eight bytes fit one number
        rank = rank << np.uint64(8 * width) | rank[start + (within + width) % size]
        width *= 2
    before = (rank >> np.uint64(32)).astype(np.uint32)[start + (within - 4) % size]
    while width < WINDOW:
        rank = np.unique(rank, return_inverse=True)[1]
        rank, width = rank * len(data) + rank[start + (within + width) % size], width * 2
    order = np.argsort(rank, kind="stable")
    return order, before[order]


def equal_windows(strings: list[bytes], parts: int = PARTS) -> np.ndarray:
    """Number the windows of all strings so that equal windows have equal numbers.

    Positions count through the strings, each followed by an end mark.  Each part
    of the strings gets its own transform.  The merge starts with the parts one
    after another; a refinement deals the entries by the four bytes before them
    (two, if there are too many different fours), which sorts them by as many
    bytes more.  Entries are told apart in the round that reaches the end of their
    common prefix, so the intervals left after ``WINDOW`` bytes are the repeated
    windows.  No suffix is compared or sorted again.
    """
    cuts = np.linspace(0, len(strings), parts + 1).astype(int)
    transforms = [_transform(strings[a:b]) for a, b in zip(cuts, cuts[1:]) if b > a]
    starts = offsets([len(order) for order, _ in transforms])
    before = np.concatenate([last for _, last in transforms])
    different, fours = np.unique(before, return_inverse=True)
    step = 4 if len(different) <= 1 << 16 else 2
    before = (fours if step == 4 else before & np.uint32(0xFFFF)).astype(np.uint16)
    part = np.repeat(np.arange(len(transforms), dtype=np.uint8), np.diff(starts))
    interval, last = np.zeros(len(part), np.int32), np.empty_like(before)
    for _ in range(WINDOW // step):
        for own, (a, b) in enumerate(zip(starts, starts[1:])):
            last[np.flatnonzero(part == own)] = before[a:b]      # each part's entries keep their order
        deal = np.argsort(last, kind="stable")
        dealt, part, interval = last[deal], part[deal], interval[deal]
        new = np.ones(len(part), bool)
        new[1:] = (dealt[1:] != dealt[:-1]) | (interval[1:] != interval[:-1])
        interval = np.cumsum(new, dtype=np.int32)
    number = np.empty(len(part), np.int32)
    for own, (order, _) in enumerate(transforms):
        number[order + starts[own]] = interval[part == own]
    return number


def _in_common(strings: list[bytes], anchors: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """From and up to which window each string may share windows with others; both 0 if it shares none.

    Equal windows have their anchors at the same place, so they also agree in the
    bytes that all windows with an anchor near that place have in common.
    """
    once, out = {}, np.zeros((len(strings), 2), np.int64)
    for row, (data, anchor, count) in enumerate(zip(strings, anchors.tolist(), windows.tolist())):
        for place in range(0, WINDOW - GRAM + 1, REACH):
            begin, end = max(0, anchor - place - REACH + 1), min(count, anchor - place + 1)
            if begin < end:
                other = once.setdefault((place, data[anchor - place:anchor - place - REACH + 1 + WINDOW]), (row, begin, end))
                if other[0] != row:
                    for one, a, b in (other, (row, begin, end)):
                        out[one] = (min(a, out[one, 0]), max(b, out[one, 1])) if out[one, 1] else (a, b)
    return out


def _earliest(table: pa.Table) -> pa.Table:
    """For each string of a shard, where its windows stand first: stretches ``at, size, doc, place``."""
    strings, windows = table["bytes"].to_pylist(), table["windows"].to_numpy()
    row = np.repeat(np.arange(len(strings)), windows)
    at = np.arange(len(row)) - np.repeat(offsets(windows)[:-1], windows)
    doc, place = table["doc_id"].to_numpy()[row], table["begin"].to_numpy()[row] + at
    begin, end = _in_common(strings, table["anchor"].to_numpy(), windows).T
    shared = np.flatnonzero((at >= begin[row]) & (at < end[row]))
    if len(shared):
        cut = [s[a:b + WINDOW - 1] if b else b"" for s, a, b in zip(strings, begin.tolist(), end.tolist())]
        start = np.zeros(len(cut), np.int64)
        start[end > 0] = offsets([len(s) + 1 for s in cut if s])[:-1]
        number = equal_windows([s for s in cut if s])[(start - begin)[row[shared]] + at[shared]]
        order = np.lexsort((place[shared], doc[shared], number))
        first = shared[order[np.searchsorted(number[order], number)]]
        doc[shared], place[shared] = doc[first], place[first]
    new = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(doc, prepend=-1) != 0) | (np.diff(place, prepend=-9) != 1))
    return pa.table({"key": table["key"].take(pa.array(row[new])), "string": table["string"].take(pa.array(row[new])),
                     "at": at[new], "size": np.diff(new, append=len(row)), "doc": doc[new], "place": place[new]})


def _earliest_one_by_one(strings: DataFrame) -> DataFrame:
    """What :func:`_earliest` finds, by grouping each window on its own: no group's size matters."""
    windows = strings.select("key", "string", "doc_id", "begin", F.posexplode(F.expr(
        f"transform(sequence(0, windows - 1), i -> substring(bytes, i + 1, {WINDOW}))")).alias("at", "window"))
    first = windows.groupBy("window").agg(F.min(F.struct("doc_id", (F.col("begin") + F.col("at")).alias("place"))).alias("first"))
    return windows.join(first, "window").selectExpr(
        "key", "string", "CAST(at AS LONG) AS at", "1L AS size", "first.doc_id AS doc", "first.place")


def repeated_spans(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans``: byte ranges covered by windows that start earlier in the corpus.

    Earlier means in a document with a smaller id, or before in the same one.
    Rows that share an id count as one document.
    """
    spark, folder = documents.sparkSession, fresh_dir(documents.sparkSession, "repeats")
    runs = anchored_strings(documents)
    often = written(spark, anchor_keys(documents).groupBy("key").count().where("count > 1").select("key"), f"{folder}/often")
    runs = written(spark, runs.join(often, "key", "left_semi"), f"{folder}/runs")
    distinct = runs.groupBy("key", "string").agg(F.min(F.struct("doc_id", "begin", "anchor", "windows")).alias("first"))
    # Where all strings around an anchor are equal, each of their windows stands first in the first of them.
    by_key = distinct.groupBy("key").agg(F.count("*").alias("strings"), F.min(F.struct("string", "first")).alias("one"))
    alone = by_key.where("strings = 1").selectExpr(
        "key", "one.string", "0L AS at", "CAST(one.first.windows AS LONG) AS size",
        "one.first.doc_id AS doc", "one.first.begin AS place")
    several = by_key.where("strings > 1").select("key", (F.col("strings") > SHARD_STRINGS).alias("crowded"))
    differing = distinct.join(several, "key")
    wanted = (differing.select("first.doc_id", F.struct("key", "string", "crowded", "first.begin", "first.anchor", "first.windows").alias("run"))
              .groupBy("doc_id").agg(F.collect_list("run").alias("runs")))

    @F.arrow_udf("array<binary>")
    def cut(texts: pa.Array, runs: pa.Array) -> pa.Array:
        out = []
        for text, own in zip(texts, runs):
            data = text.as_py().encode()
            out.append([data[r["begin"]:r["begin"] + r["windows"] + WINDOW - 1] for r in own.as_py()])
        return pa.array(out, pa.list_(pa.binary()))

    strings = (documents.where("text IS NOT NULL").dropDuplicates(["doc_id"]).select("doc_id", "text").join(wanted, "doc_id")
               .select("doc_id", F.explode(F.arrays_zip("runs", cut("text", "runs").alias("bytes"))).alias("s"))
               .select("doc_id", "s.runs.*", "s.bytes"))
    strings = written(spark, strings, f"{folder}/strings")
    shards = max(1, strings.count() // SHARD_STRINGS)
    merged = strings.where("NOT crowded").groupBy(F.pmod("key", F.lit(shards)).alias("shard")).applyInArrow(
        _earliest, "key long, string long, at long, size long, doc long, place long")
    earliest = merged.union(_earliest_one_by_one(strings.where("crowded"))).union(alone)
    begin = F.col("begin") + F.col("at")
    later = (F.col("doc") < F.col("doc_id")) | ((F.col("doc") == F.col("doc_id")) & (F.col("place") < begin))
    return (runs.join(earliest, ["key", "string"]).where(later)
            .select("doc_id", F.struct(begin.alias("start"), (begin + F.col("size") + WINDOW - 1).alias("end")).alias("span"))
            .groupBy("doc_id").agg(F.array_sort(F.collect_set("span")).alias("spans")))


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Add ``kept``, each text's UTF-8 bytes without repeated spans, and ``removed``, those spans merged.

    Null texts count as empty, and rows without an id stay whole.  Columns of
    these names are replaced.
    """
    @F.arrow_udf("struct<kept:binary,removed:array<struct<start:int,end:int>>>")
    def clean(texts: pa.Array, spans: pa.Array) -> pa.Array:
        counts = pc.fill_null(pc.list_value_length(spans), 0).to_numpy()
        flat, row = spans.flatten(), np.repeat(np.arange(len(texts)), counts)
        shift = row << 40                                   # keeps the spans of different texts apart
        begin, reach = flat.field("start").to_numpy() + shift, np.maximum.accumulate(flat.field("end").to_numpy() + shift)
        first = np.flatnonzero(begin > np.concatenate([[-1], reach[:-1]])[:len(begin)])
        begin, end = (begin - shift)[first], (reach - shift)[np.append(first, len(row))[1:] - 1]
        own = np.searchsorted(row[first], np.arange(len(texts) + 1))
        kept = []
        for text, a, b in zip(texts.to_pylist(), own, own[1:]):
            data, free = (text or "").encode(), [0, *end[a:b].tolist()]
            kept.append(b"".join([data[x:y] for x, y in zip(free, [*begin[a:b].tolist(), len(data)])]))
        merged = pa.StructArray.from_arrays([pa.array(begin, pa.int32()), pa.array(end, pa.int32())], ["start", "end"])
        removed = pa.ListArray.from_arrays(pa.array(own, pa.int32()), merged)
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), removed], ["kept", "removed"])

    own = documents.drop("kept", "removed")
    spans = repeated_spans(documents).withColumnRenamed("spans", "repeated_spans")
    return (own.join(spans, "doc_id", "left").withColumn("repeated_spans", clean("text", "repeated_spans"))
            .select(*own.columns, "repeated_spans.*"))


def removal_report(documents: DataFrame) -> DataFrame:
    """Size, removed bytes and spans, and a digest of what is kept, for every document."""
    done = remove_repeats(documents.select("doc_id", "text"))
    lost = F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return done.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), lost.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
