"""Language of texts and of the words in them, by a linear-chain conditional random field."""

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postwave.llm.sampling import sample_of_each
from postwave.llm.text import offsets, text_slices

UNKNOWN = "und"
WORD = re.compile(r"[^\W\d_]+")
CHAIN = 64                   # words per chain; a text is covered by consecutive chains
SWITCH = 16                  # words between language switches in the training chains
SLOTS = 1 << 17              # weights per language
CACHED_WORDS = 300_000
TRAINING_DOCUMENTS = 800
ROUNDS = 30


def _chains(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut texts of ``sizes`` words into chains: the word at each place (-1: none), and each chain's text."""
    counts = -(-sizes // CHAIN)
    text = np.repeat(np.arange(len(sizes)), counts)
    part = np.arange(len(text)) - np.repeat(offsets(counts)[:-1], counts)
    at = part[:, None] * CHAIN + np.arange(CHAIN)
    return np.where(at < sizes[text][:, None], at + offsets(sizes)[text][:, None], -1), text


class LanguageModel:
    """Weights of word features and of transitions between the languages of neighbouring words."""

    def __init__(self, languages: list[str]):
        self.languages = languages
        self.weights = np.zeros((SLOTS, len(languages)), np.float32)
        self.moves = np.zeros((len(languages), len(languages)), np.float32)
        self.lexicon: dict[str, int] = {}
        self.forget()

    def forget(self) -> None:
        self.rows: dict[str, int] = {}
        self.scores = np.zeros((0, len(self.languages)), np.float32)

    def __getstate__(self):
        return self.__dict__ | {"rows": {}, "scores": self.scores[:0]}

    def features(self, word: str) -> list[int]:
        """Slots of a word's affixes, its three-letter runs, and the languages whose lexicons hold it."""
        form = f"^{word}$".encode()
        runs = [crc32(form[i:i + 3], 3) for i in range(len(form) - 2)]
        return [slot % SLOTS for slot in (
            crc32(form[:3], 1), crc32(form[:4], 1), crc32(form[-3:], 2), crc32(form[-4:], 2), crc32(form[-5:], 2),
            crc32(b"lexicon", self.lexicon.get(word, 0)), *runs)]

    def slots(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        lists = [self.features(w) for w in words]
        return np.concatenate(lists), offsets([len(x) for x in lists])[:-1]

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Language scores of each word; those of words seen before come from a cache of bounded size."""
        new = set(words).difference(self.rows)
        if new and len(self.rows) > CACHED_WORDS:
            self.forget()
            new = set(words)
        if new:
            fresh = sorted(new)
            slots, starts = self.slots(fresh)
            self.rows.update(zip(fresh, range(len(self.scores), len(self.scores) + len(fresh))))
            self.scores = np.concatenate([self.scores, np.add.reduceat(self.weights[slots], starts)])
        return self.scores[np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))]

    def marginals(self, scores: np.ndarray, chains: np.ndarray, pairs: bool = False):
        """Forward-backward: language probabilities at each place of each chain.

        With ``pairs`` also the expected number of moves between languages.
        """
        real = (chains >= 0).T[..., None]
        odds = np.exp(scores - scores.max(1, keepdims=True))[chains.T]
        odds[~real[..., 0]] = 1
        move = np.exp(self.moves)
        ahead, back = np.empty_like(odds), np.ones_like(odds)
        ahead[0] = odds[0] / odds[0].sum(1, keepdims=True)
        for t in range(1, CHAIN):
            now = (ahead[t - 1] @ move) * odds[t]
            ahead[t] = now / now.sum(1, keepdims=True)
        for t in range(CHAIN - 2, -1, -1):
            now = (odds[t + 1] * back[t + 1]) @ move.T
            back[t] = np.where(real[t + 1], now / now.sum(1, keepdims=True), 1)
        chance = ahead * back
        chance /= chance.sum(2, keepdims=True)
        if not pairs:
            return chance
        both = ahead[:-1, :, :, None] * move * (odds * back)[1:, :, None, :]
        return chance, (both / both.sum((2, 3), keepdims=True) * real[1:, ..., None]).sum((0, 1))

    def fit(self, texts: list[str], labels: list[int]) -> "LanguageModel":
        """Maximise the likelihood of labelled words.

        A text's words carry its label.  The training chains take runs of words
        from different texts in turn, so the transitions are those of texts that
        switch languages.
        """
        words, label = [], []
        for text, own in zip(texts, labels):
            found = WORD.findall(text.lower())
            words.append(found)
            label.append(np.full(len(found), own))
            for word in set(found):
                self.lexicon[word] = self.lexicon.get(word, 0) | 1 << own
        runs = [(w[i:i + SWITCH], y[i:i + SWITCH]) for w, y in zip(words, label) for i in range(0, len(w), SWITCH)]
        order = np.random.default_rng(0).permutation((len(runs) + 1) // 2)
        runs = [r for i in order for r in runs[2 * i:2 * i + 2]]
        if not runs:
            return self
        flat = [w for run, _ in runs for w in run]
        truth = np.concatenate([y for _, y in runs])
        distinct, word_of = np.unique(flat, return_inverse=True)
        slots, starts = self.slots(distinct.tolist())
        counts = np.diff(starts, append=len(slots))
        chains, _ = _chains(np.array([len(flat)]))
        real = chains >= 0
        kinds = len(self.languages)
        seen = np.bincount(word_of * kinds + truth, minlength=len(distinct) * kinds).reshape(-1, kinds)
        follow = real[:, 1:]
        moved = np.bincount(truth[chains[:, :-1][follow]] * kinds + truth[chains[:, 1:][follow]],
                            minlength=kinds * kinds).reshape(kinds, kinds)
        squares, move_squares = np.full(self.weights.shape, 1e-6, np.float32), np.full(self.moves.shape, 1e-6)
        for _ in range(ROUNDS):
            scores = np.add.reduceat(self.weights[slots], starts)
            chance, moves = self.marginals(scores[word_of], chains, pairs=True)
            at = (word_of[chains.T[real.T]][:, None] * kinds + np.arange(kinds)).ravel()
            expected = np.bincount(at, chance[real.T].ravel(), len(distinct) * kinds).reshape(-1, kinds)
            slope = np.repeat(seen - expected, counts, axis=0)
            step = np.stack([np.bincount(slots, s, SLOTS) for s in slope.T], 1) - 0.1 * self.weights
            squares += step ** 2
            self.weights += 0.3 * step / np.sqrt(squares)
            step = moved - moves - 0.1 * self.moves
            move_squares += step ** 2
            self.moves += (0.3 * step / np.sqrt(move_squares)).astype(np.float32)
        return self

    def label(self, texts: list[str]) -> Iterator[tuple[list[str], np.ndarray]]:
        """Words of each text with the language probabilities of every word."""
        words = [WORD.findall(t.lower()) for t in texts]
        words = [w if any(any(map(str.isalpha, x)) for x in w) else [] for w in words]
        flat = [x for w in words for x in w]
        chance = np.zeros((0, len(self.languages)))
        if flat and self.languages:
            chains, _ = _chains(np.array([len(w) for w in words]))
            places = self.marginals(self.word_scores(flat), chains).transpose(1, 0, 2)
            chance = places[chains >= 0]
        ends = offsets([len(w) for w in words])
        return ((w, chance[a:b]) for w, a, b in zip(words, ends, ends[1:]))


def fit(labelled: DataFrame, rows: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Fit a model on about ``rows`` of the given ``doc_id, text, lang`` rows, with some of every language."""
    known = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", "lang")
    sample = sample_of_each(known, "doc_id", "lang", rows).toPandas().sort_values("doc_id")
    languages = sorted(set(sample.lang))
    return LanguageModel(languages).fit(sample.text.to_list(), [languages.index(x) for x in sample.lang])


def predict(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang`` and ``score`` (mean probability over all words) of each whole text.

    Null texts and texts without a letter get ``und`` with score 0, as does
    everything if the model knows no language.
    """
    @F.arrow_udf("struct<lang:string,score:double>")
    def languages(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in text_slices(batch):
                shares = [p.mean(0) if len(p) else None for _, p in model.label(texts)]
                yield pa.StructArray.from_arrays(
                    [pa.array([UNKNOWN if p is None else model.languages[p.argmax()] for p in shares], pa.string()),
                     pa.array([0.0 if p is None else min(1.0, float(p.max())) for p in shares], pa.float64())],
                    ["lang", "score"])
    # Else a filter on the result would make Spark predict twice.
    return languages.asNondeterministic()(text)


def label_words(text: Column, model: LanguageModel) -> Column:
    """Each word of each text, in order and lower case, with its likeliest language: finds language switches."""
    @F.arrow_udf("array<struct<word:string,lang:string>>")
    def words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("word", pa.string()), ("lang", pa.string())]))
        for batch in batches:
            for texts in text_slices(batch):
                yield pa.array([[{"word": w, "lang": model.languages[i]} for w, i in zip(words, p.argmax(1))]
                                if len(p) else [] for words, p in model.label(texts)], kind)
    return words(text)


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, for measuring accuracy."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def language_report(documents: DataFrame) -> DataFrame:
    """Predicted language of every document, by a model that saw no held-out one."""
    model = fit(documents.where(~held_out(F.col("doc_id"))))
    return (documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), predict(F.col("text"), model).alias("p"))
            .select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score"))
