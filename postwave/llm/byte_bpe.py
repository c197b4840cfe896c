"""Byte-level BPE: text to token ids and back, with a published rank file.

Pre-tokenisation follows the usual split rule of byte-level vocabularies::

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

but runs no regular expression.  Every code point gets a class, and each class
is a transition function of a small automaton that knows where pieces begin.
Composing such functions is associative, so an array scan finds the state at
every position at once.  The pieces then go through a cache of merged pairs.
"""

import base64
import functools
import heapq
import os
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postwave.llm.text import offsets, text_slices

RANK_FILE = "byte_bpe_50k.tiktoken"
CACHED_PIECES = 300_000
LONG_PIECE = 100
NO_RANK = 1 << 30
TOKENS_TYPE = "struct<ids:array<int>,ends:array<int>>"

# Code points with the White_Space property.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
               0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

LETTER, NUMBER, OTHER, SPACES, LAST_BLANK, LAST_SPACE, SHORT, LONG = range(8)
ANY, IN_LETTERS, IN_NUMBERS, IN_OTHER, IN_SPACES, PREFIXED, ONE_LEFT, TWO_LEFT = range(8)

# For each class, the state after it and the states in which it continues a piece.
STEPS = {
    LETTER: (IN_LETTERS, {IN_LETTERS: IN_LETTERS, PREFIXED: IN_LETTERS, TWO_LEFT: ONE_LEFT, ONE_LEFT: ANY}),
    NUMBER: (IN_NUMBERS, {IN_NUMBERS: IN_NUMBERS, PREFIXED: IN_NUMBERS}),
    OTHER: (IN_OTHER, {IN_OTHER: IN_OTHER, PREFIXED: IN_OTHER}),
    SPACES: (IN_SPACES, {IN_SPACES: IN_SPACES}),          # white space before more of it, or at the end
    LAST_BLANK: (PREFIXED, {}),                           # a blank that joins the piece after it
    LAST_SPACE: (ANY, {}),                                # other white space before something visible
    SHORT: (ONE_LEFT, {IN_OTHER: IN_OTHER, PREFIXED: IN_OTHER}),   # apostrophe of 's 't 'm 'd
    LONG: (TWO_LEFT, {IN_OTHER: IN_OTHER, PREFIXED: IN_OTHER}),    # apostrophe of 're 've 'll
}


@functools.cache
def point_classes() -> np.ndarray:
    """LETTER, NUMBER, OTHER or SPACES for every code point.

    Which code points are letters or numbers depends on the version of Unicode.
    So tiktoken is asked for its own: it encodes only what its pattern matches.
    """
    table = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    every = np.r_[:0xD800, 0xE000:sys.maxunicode + 1].astype("<u4").tobytes().decode("utf-32-le")
    single_bytes = {bytes([i]): i for i in range(256)}
    for kind, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}")):
        library = tiktoken.Encoding(pattern, pat_str=pattern, mergeable_ranks=single_bytes, special_tokens={})
        matched = bytes(library.encode_ordinary(every)).decode()
        table[np.frombuffer(matched.encode("utf-32-le"), np.uint32)] = kind
    table[WHITE_SPACE] = SPACES
    return table


@functools.cache
def _automaton() -> dict[str, bytes]:
    """Byte tables of the automaton; its functions, all compositions included, number under 16.

    ``step`` gives a class's function, ``open`` that function at a text's start,
    ``join`` (first * 16 + second) a composition, ``state`` the state a function
    leads to from the start, ``begins`` (class * 8 + state) whether a piece begins.
    """
    steps = [tuple(go.get(s, first) for s in range(8)) for first, go in STEPS.values()]
    opening = [(f[ANY],) * 8 for f in steps]
    known = list(dict.fromkeys(steps + opening))
    for f in known:                                        # grows until it is closed
        for g in tuple(known):
            known.extend({tuple(b[s] for s in a) for a, b in ((f, g), (g, f))} - set(known))
    join = bytearray(256)
    for i, f in enumerate(known):
        for j, g in enumerate(known):
            join[i * 16 + j] = known.index(tuple(g[s] for s in f))
    tables = {
        "step": [known.index(f) for f in steps],
        "open": [known.index(f) for f in opening],
        "join": join,
        "state": [f[ANY] for f in known],
        "begins": [s not in go for _, go in STEPS.values() for s in range(8)],
    }
    return {name: bytes(table).ljust(256, b"\0") for name, table in tables.items()}


def _look_up(table: str, at: np.ndarray) -> np.ndarray:
    return np.frombuffer(at.tobytes().translate(_automaton()[table]), np.uint8).reshape(at.shape)


def _scan(steps: np.ndarray, lane: int = 64) -> np.ndarray:
    """Running composition of step functions: lanes side by side, then across lanes."""
    lanes = -(-len(steps) // lane)
    grid = np.zeros(lanes * lane, np.uint8)
    grid[:len(steps)] = steps
    grid = np.ascontiguousarray(grid.reshape(lanes, lane).T)
    for j in range(1, lane):
        grid[j] = _look_up("join", grid[j - 1] * 16 + grid[j])
    if lanes > 1:
        grid[:, 1:] = _look_up("join", _scan(grid[-1], lane)[:-1] * 16 + grid[:, 1:])
    return grid.T.ravel()[:len(steps)]


def piece_starts(text: str, first: np.ndarray) -> np.ndarray:
    """Code-point positions at which pieces begin; ``first`` holds the texts' starts."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    kind = point_classes().take(points)
    last = np.append(first[1:], len(points)) - 1
    after = np.append(kind[1:], np.uint8(SPACES))
    after[last] = SPACES
    visible = (kind == SPACES) & (after != SPACES)
    kind[visible] = np.where(points[visible] == 0x20, LAST_BLANK, LAST_SPACE)
    for at in np.flatnonzero(points == 0x27).tolist():
        end = int(last[np.searchsorted(last, at)]) + 1
        if text[at + 1:min(at + 2, end)] in ("s", "t", "m", "d"):
            kind[at] = SHORT
        elif text[at + 1:min(at + 3, end)] in ("re", "ve", "ll"):
            kind[at] = LONG
    steps = _look_up("step", kind).copy()
    steps[first] = _look_up("open", kind[first])
    state = np.append(np.uint8(ANY), _look_up("state", _scan(steps)[:-1]))
    state[first] = ANY
    return np.flatnonzero(_look_up("begins", kind * 8 + state))


class Vocabulary:
    """Ranks of a vocabulary, with a cache of the packed token ids of pieces seen so far."""

    def __init__(self, rank_file: bytes):
        pairs = (line.split() for line in rank_file.splitlines() if line)
        ranks = self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.sizes = np.array([len(t) for t in tokens], np.int32)
        self.starts = offsets(self.sizes)[:-1].astype(np.int32)
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.single = np.array([ranks[bytes([i])] for i in range(256)], np.int64)
        joins = sorted((ranks[t[:i]] * len(tokens) + ranks[t[i:]], rank) for t, rank in ranks.items()
                       for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks)
        self.pairs, self.pair_ranks = np.array(joins, np.int64).T.copy()
        self.cache: dict[str, bytes] = {}

    def _ranks_at(self, at: np.ndarray, ids: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """Rank of the pair that starts at each of the positions; NO_RANK where none may join."""
        after = np.minimum(at + 1, len(ids) - 1)
        pair = ids[at] * len(self.sizes) + ids[after]
        found = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        fits = (self.pairs[found] == pair) & (owner[at] == owner[after]) & (after > at)
        return np.where(fits, self.pair_ranks[found], NO_RANK)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Packed token ids of distinct pieces.

        All pieces take a step at once: each joins its neighbouring pair of
        lowest rank, leftmost first, until it has none left.
        """
        ids = self.single[np.frombuffer(b"".join(pieces), np.uint8)]
        owner = np.repeat(np.arange(len(pieces)), [len(p) for p in pieces])
        rank = self._ranks_at(np.arange(len(ids)), ids, owner)
        ended = []
        while len(ids):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            best = np.minimum.reduceat((rank << 32) + np.arange(len(ids)), starts)
            joins = best < NO_RANK << 32
            drop = np.repeat(~joins, np.diff(starts, append=len(ids)))
            ended.append((owner[drop], ids[drop]))
            at = best[joins] & 0xFFFFFFFF
            ids[at] = rank[at]
            drop[at + 1] = True
            ids, owner, rank = ids[~drop], owner[~drop], rank[~drop]
            at -= np.cumsum(drop)[at]
            rank[at] = self._ranks_at(at, ids, owner)
            at = at[at > 0] - 1
            rank[at] = self._ranks_at(at, ids, owner)
        owner, ids = (np.concatenate(x) for x in zip(*ended))
        packed = ids[np.argsort(owner, kind="stable")].astype(np.int32).tobytes()
        ends = (4 * np.cumsum(np.bincount(owner, minlength=len(pieces)))).tolist()
        return [packed[a:b] for a, b in zip([0, *ends], ends)]

    def merge_long(self, piece: bytes) -> bytes:
        """The same merges for one piece from a queue, whose cost is not the square of its length."""
        ranks, size = self.ranks, len(piece)
        end = list(range(1, size + 1))      # end of the symbol at each start; 0 once it is joined
        before = list(range(-1, size))      # start of the symbol that ends there
        queue = [(rank, i, i + 1, i + 2) for i in range(size - 1)
                 if (rank := ranks.get(piece[i:i + 2])) is not None]
        heapq.heapify(queue)
        while queue:
            _, start, middle, stop = heapq.heappop(queue)
            if end[start] != middle or end[middle] != stop:
                continue
            end[start], end[middle], before[stop] = stop, 0, start
            if stop < size and (rank := ranks.get(piece[start:end[stop]])) is not None:
                heapq.heappush(queue, (rank, start, stop, end[stop]))
            if start and (rank := ranks.get(piece[before[start]:stop])) is not None:
                heapq.heappush(queue, (rank, before[start], start, stop))
        out, at = [], 0
        while at < size:
            out.append(ranks[piece[at:end[at]]])
            at = end[at]
        return np.array(out, np.int32).tobytes()

    def look_up(self, pieces: list[str]) -> np.ndarray:
        """Token ids of consecutive pieces; the cache holds at most CACHED_PIECES besides these."""
        cache = self.cache
        new = set(pieces).difference(cache)
        if new and len(cache) > CACHED_PIECES:
            cache.clear()
            new = set(pieces)
        long = {p for p in new if len(p) > LONG_PIECE}
        if short := list(new - long):
            cache.update(zip(short, self.merge([p.encode() for p in short])))
        cache.update((p, self.merge_long(p.encode())) for p in long)
        ids = np.frombuffer(b"".join(map(cache.__getitem__, pieces)), np.int32)
        for p in long:
            del cache[p]
        return ids

    def encode(self, texts: list[str]) -> pa.StructArray:
        """Token ids of each text, with the byte offset at which each token ends."""
        joined = "".join(texts)
        sizes = np.array([len(t) for t in texts], np.int64)
        ids = np.empty(0, np.int32)
        if joined:
            starts = piece_starts(joined, offsets(sizes)[:-1][sizes > 0]).tolist()
            starts.append(len(joined))
            pieces = [joined[a:b] for a, b in zip(starts, starts[1:])]
            ids = self.look_up(pieces)
        ends = np.cumsum(self.sizes.take(ids), dtype=np.int64)
        text_ends = np.cumsum([len(t) if t.isascii() else len(t.encode()) for t in texts], dtype=np.int64)
        rows = np.append(0, np.searchsorted(ends, text_ends, side="right")).astype(np.int32)
        ends -= np.repeat(np.append(0, text_ends[:-1]), np.diff(rows))
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(rows, ids), pa.ListArray.from_arrays(rows, ends.astype(np.int32))],
            ["ids", "ends"])

    def decode(self, tokens: pa.StructArray) -> pa.Array:
        """The bytes that each row's tokens stand for, placed by their offsets."""
        lists, ends = tokens.field("ids"), tokens.field("ends")
        ids = lists.flatten().to_numpy()
        rows = offsets(np.diff(lists.offsets.to_numpy()))
        stops = ends.flatten().to_numpy().astype(np.int64)
        sizes = np.where(rows[1:] > rows[:-1], stops[rows[1:] - 1] if len(stops) else 0, 0)
        row_starts = offsets(sizes)
        stops = stops + np.repeat(row_starts[:-1], np.diff(rows))
        starts = np.append(0, stops[:-1])[:len(stops)]
        source = np.arange(row_starts[-1], dtype=np.int32)
        source += np.repeat((self.starts.take(ids) - starts).astype(np.int32), (stops - starts))
        data = pa.py_buffer(self.bytes.take(source))
        return pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(row_starts.astype(np.int32)), data])


@functools.lru_cache(maxsize=2)
def vocabulary(ranks: bytes) -> Vocabulary:
    """The vocabulary of a rank file, kept with its cache for the next task of this process."""
    return Vocabulary(ranks)


def read_ranks(path: str | None = None) -> bytes:
    """The rank file at ``path``; by default the one in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return file.read()


def encode(text: Column, ranks: bytes) -> Column:
    """Struct of ``ids`` and ``ends`` (byte offsets at which tokens end) of each whole text.

    Equal to the vocabulary's reference encoding without special tokens.  A
    null or empty text has no tokens.
    """
    @F.arrow_udf(TOKENS_TYPE)
    def tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocab = vocabulary(ranks)
        for batch in batches:
            for texts in text_slices(batch):
                yield vocab.encode(texts)
    return tokens(text)


def decode(tokens: Column, ranks: bytes) -> Column:
    """UTF-8 bytes of encoded texts; rows without tokens give empty bytes."""
    @F.arrow_udf("binary")
    def data(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocab = vocabulary(ranks)
        for batch in batches:
            yield vocab.decode(batch)
    return data(tokens)


def round_trip(text: Column, ranks: bytes) -> Column:
    """Struct of ``ids``, ``ends`` and the ``decoded`` bytes, in one pass over each text."""
    @F.arrow_udf("struct<ids:array<int>,ends:array<int>,decoded:binary>")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocab = vocabulary(ranks)
        for batch in batches:
            for texts in text_slices(batch):
                tokens = vocab.encode(texts)
                yield pa.StructArray.from_arrays([*tokens.flatten(), vocab.decode(tokens)],
                                                 ["ids", "ends", "decoded"])
    return both(text)


def token_digests(documents: DataFrame, ranks: bytes) -> DataFrame:
    """Token count and digests of every document's ids and decoded text.

    ``ids_sha256`` is over the decimal ids joined by one space, ``decoded_sha256``
    over the decoded bytes: two vocabularies or releases can be compared by them.
    """
    return (documents.select("doc_id", round_trip(F.col("text"), ranks).alias("t"))
            .select("doc_id", F.size("t.ids").cast("long").alias("n_tokens"),
                    F.sha2(F.array_join(F.col("t.ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                    F.sha2("t.decoded", 256).alias("decoded_sha256")))
