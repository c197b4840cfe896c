"""The most strongly bound phrases of each language, by best-first growth of frequent prefixes.

A phrase's score compares its count with the counts of the two parts of its worst
cut, ``floor(1000 * count * words / (left * right))``.  As ``right`` is at least
``count``, no phrase that starts with a word scores above ``1000 * words / count of
the word``, however it goes on.  Words are therefore grown into phrases from the
highest bound down, and a language is settled once its last wanted score lies above
the bound of every word that has not been grown.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postwave.llm.words import Words, followed, mixed, slices, words
from postwave.sources.workspace import fresh_dir, written

BLANKS, BREAKS = b" \t", b".,;:!?\n\x0b\x0c\r"
LONGEST = 5
UNKNOWN = "und"
WAVE_PHRASES = 1_000_000        # most phrases of a length that the words of one wave can grow into
FILTER_BITS = np.uint64(24)
HELD = 4_000_000                # phrases counted within a task before it hands them on
EDGE = -1                       # stands for the neighbour of a phrase at the edge of its piece


class Known:
    """A sorted set of phrase hashes that is quick to search."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.sort(keys.view(np.uint64))
        self.likely = np.zeros(1 << int(FILTER_BITS), bool)
        self.likely[self.keys >> (np.uint64(64) - FILTER_BITS)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the known ones in ``hashes``, and their places in ``keys``."""
        at = np.flatnonzero(self.likely[hashes >> (np.uint64(64) - FILTER_BITS)])
        if not len(at):
            return at, at
        key = np.minimum(np.searchsorted(self.keys, hashes[at]), len(self.keys) - 1)
        hit = self.keys[key] == hashes[at]
        return at[hit], key[hit]


def _shared(spark: SparkSession, keys: DataFrame) -> Broadcast:
    """Send the ``key`` column to all tasks; callers bound its length by the wave."""
    return spark.sparkContext.broadcast(np.array(keys.select("key").toArrow()["key"].to_numpy(), np.int64))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Words, np.ndarray, pa.Array]]:
    """Words of ``text, lang, salt`` batches, their hashes within their language, and the texts' languages."""
    for batch in batches:
        for start, texts in slices(batch["text"]):
            found = words(texts, BLANKS, BREAKS)
            salt = batch["salt"].slice(start, len(texts)).to_numpy().view(np.uint64)
            yield found, mixed(found.hash ^ salt[found.text]), batch["lang"].slice(start, len(texts))


def _runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each word on."""
    run = hashes
    for after in range(1, length):
        run = followed(run[:-1], hashes[after:])
    return run


class Counter:
    """Counts of hashes, handed on in batches of bounded size."""

    def __init__(self):
        self.keys, self.counts, self.size = [], [], 0

    def add(self, keys: np.ndarray) -> bool:
        keys, counts = np.unique(keys, return_counts=True)
        self.keys.append(keys)
        self.counts.append(counts)
        self.size += len(keys)
        return self.size > HELD

    def take(self) -> pa.RecordBatch:
        keys, counts = (np.concatenate(x) if x else np.empty(0, np.int64) for x in (self.keys, self.counts))
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
        counts = np.add.reduceat(counts, first) if len(first) else counts
        self.__init__()
        return pa.RecordBatch.from_arrays([pa.array(keys[first].view(np.int64)), pa.array(counts)], ["key", "n"])


def _word_counts(documents: DataFrame) -> DataFrame:
    """``lang, key, n``: occurrences of each word."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique().to_pylist():
                counter = Counter()
                own = batch.filter(pc.equal(batch["lang"], lang))
                for _, hashes, _ in _read([own]):
                    counter.add(hashes)
                made = counter.take()
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(made)), *made.columns], ["lang", "key", "n"])
    return (documents.mapInArrow(count, "lang string, key long, n long")
            .groupBy("lang", "key").agg(F.sum("n").alias("n")))


def _grown(documents: DataFrame, prefixes: Broadcast, length: int, support: int) -> DataFrame:
    """``key, n``: phrases with one word more than the ``length`` of the given prefixes that occur often enough."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counter = Known(prefixes.value), Counter()
        for found, hashes, _ in _read(batches):
            prefix = _runs(hashes, length)
            at, _ = known.find(prefix[:-1])
            at = at[found.piece[at] == found.piece[at + length]]
            if counter.add(followed(prefix[at], hashes[at + length])):
                yield counter.take()
        yield counter.take()
    return (documents.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= support))


FOUND = "key long, n long, lang string, phrase string, heads array<long>, tails array<long>, " \
        "least_before long, most_before long, least_after long, most_after long"


def _looked_up(documents: DataFrame, asked: Broadcast) -> DataFrame:
    """Every asked phrase that occurs: count, language, text, the keys of its parts, and the range of its neighbour words.

    ``heads[k]`` and ``tails[k]`` are what a cut after ``k + 1`` words leaves.  If
    the smallest and the largest hash of the words before (or after) a phrase are
    equal, it always stands within the same longer phrase.
    """
    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Known(asked.value)
        size, top = len(known.keys), np.iinfo(np.int64)
        total, least, most = np.zeros(size, np.int64), np.full((2, size), top.max), np.full((2, size), top.min)
        examples: dict[int, tuple] = {}
        for found, hashes, lang in _read(batches):
            runs = [_runs(hashes, n) for n in range(1, LONGEST + 1)]
            piece = np.concatenate([[-1], found.piece, [-1]])
            around = np.concatenate([[0], hashes.view(np.int64), [0]])
            for n in range(2, LONGEST + 1):
                at, key = known.find(runs[n - 1])
                inside = found.piece[at] == found.piece[at + n - 1]
                at, key = at[inside], key[inside]
                np.add.at(total, key, 1)
                for side, beside in enumerate((at, at + n + 1)):
                    word = np.where(piece[beside] == found.piece[at], around[beside], EDGE)
                    np.minimum.at(least[side], key, word)
                    np.maximum.at(most[side], key, word)
                for k, first in zip(*(x.tolist() for x in np.unique(key, return_index=True))):
                    if k not in examples:
                        i = int(at[first])
                        text = b" ".join(found.data[found.first[j]:found.end[j]].tobytes().lower() for j in range(i, i + n))
                        cuts = range(1, n)
                        examples[k] = (lang[int(found.text[i])].as_py(), text.decode(),
                                       [int(runs[c - 1][i].view(np.int64)) for c in cuts],
                                       [int(runs[n - c - 1][i + c].view(np.int64)) for c in cuts])
        at = np.array(sorted(examples), np.int64)
        columns = [known.keys[at].view(np.int64), total[at], *zip(*map(examples.get, at.tolist()))] if len(at) else [[]] * 6
        columns += [least[0][at], most[0][at], least[1][at], most[1][at]]
        kinds = [pa.int64(), pa.int64(), *[pa.string()] * 2, *[pa.list_(pa.int64())] * 2, *[pa.int64()] * 4]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)],
                                         [x.split()[0] for x in FOUND.split(", ")])
    return documents.mapInArrow(look, FOUND).groupBy("key").agg(
        F.sum("n").alias("n"), *(F.first(x).alias(x) for x in ("lang", "phrase", "heads", "tails")),
        *(F.min(x).alias(x) for x in ("least_before", "least_after")),
        *(F.max(x).alias(x) for x in ("most_before", "most_after")))


def _in_waves(frequent: DataFrame, support: int, wave: int) -> DataFrame:
    """Add ``turn``: rarer words come first, and those of a turn grow into at most about ``wave`` phrases of a length."""
    band = F.floor(32 * F.log2("n"))
    sizes = frequent.groupBy(band.alias("band")).agg(F.sum("n").alias("n")).orderBy("band").collect()
    turns, turn, room = [], 0, wave * support
    for r in sizes:                                     # a few hundred bands, however many words
        if r["n"] > room and room < wave * support:
            turn, room = turn + 1, wave * support
        parts = -(-r["n"] // (wave * support))
        turns.append((r["band"], turn, parts))
        turn, room = turn + parts - 1, room - r["n"] if parts == 1 else 0
    turns = frequent.sparkSession.createDataFrame(turns, "band long, first long, parts long")
    return (frequent.join(F.broadcast(turns), band == F.col("band"))
            .select("lang", "key", "n", (F.col("first") + F.pmod("key", "parts")).alias("turn")))


def _scored(survivors: DataFrame, counts: DataFrame, totals: DataFrame) -> DataFrame:
    """``lang, phrase, a, l, r, n, score`` with the worst cut of each phrase (ties: the first)."""
    cuts = survivors.select("lang", "phrase", F.col("n").alias("a"),
                            F.posexplode(F.arrays_zip("heads", "tails")).alias("cut", "part"))
    heads, tails = counts.toDF("head", "l"), counts.toDF("tail", "r")
    cuts = (cuts.select("lang", "phrase", "a", "cut", F.col("part.heads").alias("head"), F.col("part.tails").alias("tail"))
            .join(heads, "head").join(tails, "tail").join(F.broadcast(totals), "lang"))
    exact = F.expr("(CAST(1000 * a AS DECIMAL(18)) * CAST(n AS DECIMAL(18))) DIV "
                   "(CAST(l AS DECIMAL(18)) * CAST(r AS DECIMAL(18)))")
    worst = F.min(F.struct(exact.alias("score"), "cut", "l", "r")).alias("worst")
    return (cuts.groupBy("lang", "phrase", "a", "n").agg(worst)
            .select("lang", "phrase", "a", "worst.l", "worst.r", "n", "worst.score"))


def _best(phrases: DataFrame, most: int) -> DataFrame:
    """Add ``rank`` and keep the first ``most`` of each language, picked in parts first so that no task gets a whole language."""
    order = F.desc("score"), F.desc("a"), "phrase"
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    for by in (["lang", part], ["lang"]):
        phrases = phrases.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order)).cast("long"))
        phrases = phrases.where(F.col("rank") <= most)
    return phrases


def top_phrases(documents: DataFrame, most: int = 2000, support: int = 100, wave: int = WAVE_PHRASES) -> DataFrame:
    """The ``most`` highest-scoring phrases of two to five words in each language.

    Takes ``text`` and ``lang`` (null: ``und``) and returns ``lang, rank, phrase,
    a, l, r, n, score``: the phrase's count, the counts of the two parts of its worst
    cut, the language's words, and ``floor(1000 * a * n / (l * r))``.  Phrases stay
    within pieces between punctuation and line breaks, compare with A-Z in lower
    case, and occur at least ``support`` times.  One that always stands within the
    same longer phrase is left out.  Ties go to the larger count, then to the
    phrase that sorts first.  Null and empty texts have no words.
    """
    spark, folder = documents.sparkSession, fresh_dir(documents.sparkSession, "phrases")
    lang = F.coalesce("lang", F.lit(UNKNOWN))
    documents = documents.select("text", lang.alias("lang"), F.xxhash64(lang).alias("salt"))
    counted = written(spark, _word_counts(documents), f"{folder}/words")
    totals = written(spark, counted.groupBy("lang").agg(F.sum("n").alias("n")), f"{folder}/totals")
    frontier = written(spark, _in_waves(counted.where(F.col("n") >= support), support, wave), f"{folder}/frontier")
    counts, best = frontier.select("key", "n"), None
    for turn in range((frontier.agg(F.max("turn")).first()[0] or 0) + 1):
        keys, prefixes, phrases = f"{folder}/keys-{turn}", frontier.where(F.col("turn") == turn), []
        for length in range(1, LONGEST):
            prefixes = written(spark, _grown(documents, _shared(spark, prefixes), length, support), f"{keys}-{length}")
            phrases.append(prefixes)
        grown = phrases[0].union(phrases[1]).union(phrases[2]).union(phrases[3])
        found = written(spark, _looked_up(documents, _shared(spark, grown)), f"{folder}/found-{turn}")
        counts = counts.union(grown)
        always = [(F.col(f"least_{side}") == F.col(f"most_{side}")) & (F.col(f"least_{side}") != EDGE)
                  for side in ("before", "after")]
        survivors = found.where((F.size("heads") == LONGEST - 1) | ~(always[0] | always[1]))
        # The end of a phrase may start with a word that has not been grown.
        ends = survivors.select(F.explode("tails").alias("key")).distinct().join(counts, "key", "left_anti")
        if not ends.isEmpty():
            ends = written(spark, _looked_up(documents, _shared(spark, ends)).select("key", "n"), f"{folder}/ends-{turn}")
            counts = counts.union(ends)
        scored = _scored(survivors, counts, totals)
        best = scored if best is None else scored.union(best.select(scored.columns))
        best = written(spark, _best(best, most), f"{folder}/best-{turn}")
        bound = F.expr("CAST(1000 * CAST(total AS DECIMAL(18)) AS DECIMAL(38)) DIV least")
        open_ = (frontier.where(F.col("turn") > turn).groupBy("lang").agg(F.min("n").alias("least"))
                 .join(totals.withColumnRenamed("n", "total"), "lang")
                 .join(best.where(F.col("rank") == most).select("lang", "score"), "lang", "left")
                 .where(F.col("score").isNull() | (F.col("score") <= bound)).select("lang"))
        frontier = frontier.join(F.broadcast(written(spark, open_, f"{folder}/open-{turn}")), "lang", "left_semi")
        if frontier.where(F.col("turn") > turn).isEmpty():
            break
    return best.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
