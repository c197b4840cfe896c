"""Personal data in texts: pattern spans, plus wider candidates judged by boosted trees."""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postwave.llm.boosting import BoostedTrees, calibrated_threshold
from postwave.llm.text import text_slices

KINDS = ("email", "ip", "card", "phone", "secret")
SPANS_TYPE = "array<struct<kind:string,start:int,end:int,base:boolean,score:double>>"
PRECISION = 0.99

# Where the trees may divide each feature (see ``features``): kind, counts, shares, and yes or no.
COUNTS = np.array([*range(65), 72, 80, 96, 112, 128, 160, 192, 256, 384, 512, 1024], np.float64)
SHARES = np.arange(32) / 32
CUTS = [np.arange(4.0), COUNTS, *[SHARES] * 4, *[COUNTS] * 3, *[np.zeros(1)] * 5]
GRADED = range(1, 9)
MOST_ROWS = 100_000

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
DIGIT = re.compile(r"[0-9]")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Candidates: long runs of token characters, long groups of digits, spelled-out addresses.
TOKEN = re.compile(r"(?<![A-Za-z0-9_/+-])[A-Za-z0-9_/+-]{16,}+")
NUMBER = re.compile(r"(?<![0-9])(?:\((?=[0-9]{1,5}\)))?[0-9](?:[ ().-]{0,2}[0-9]){7,}+")
AT = re.compile(r"[\[(]at[\])]", re.IGNORECASE)
SPELLED = re.compile(r"(?<![A-Za-z0-9._-])[A-Za-z0-9._-]{1,64}+ ?[\[(]at[\])] ?[A-Za-z0-9-]++"
                     r"(?:(?:\.| \. | ?[\[(]dot[\])] ?)[A-Za-z0-9-]++)++(?<=[A-Za-z]{2})", re.IGNORECASE)
COUNTRY = re.compile(r"\+(?:[0-9]{1,3}(?![0-9])|[0-9]{2})[ .-]*")

# Forms that are credentials beyond doubt; they serve as labels for the trees.
KEY_ID = re.compile(r"(?:AKIA|ASIA)[A-Z0-9]{16}$")
NAMED = re.compile(r"(?:password|passwd|secret|token|api[_-]?key)[\"']?\s*[=:]\s*[\"']?$", re.IGNORECASE)
HINTS = re.compile(r"pass|secret|token|key|phone|tel|call|card|visa|mail|iban|account|konto|cuenta|compte", re.IGNORECASE)


def _luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    at, free = text.find("@"), 0
    while at >= 0:
        name = text[free:at]
        start = free + len(name.rstrip(LOCAL_PART))
        free = at + 1
        if start < at and (domain := DOMAIN.match(text, at)):
            yield start, domain.end()
            free = domain.end()
        at = text.find("@", free)


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """``start, kind number, end`` of everything the plain patterns find, in order."""
    found = [(start, 0, end) for start, end in _emails(text)]
    if DIGIT.search(text):
        for m in ADDRESS.finditer(text):
            if all(len(part) < 4 and int(part or 0) < 256 for part in (p.lstrip("0") for p in m[0].split("."))):
                found.append((m.start(), 1, m.end()))
        for m in CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and _luhn(digits):
                found.append((m.start(), 2, m.end()))
        for m in PHONE.finditer(text):
            if 9 <= len(DIGIT.findall(m[0])) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def candidates(text: str) -> list[tuple[int, int, int]]:
    """Wide net: ``start, kind number, end`` of spans that may be personal data, overlaps included."""
    found = [(m.start(), 4, m.end()) for m in TOKEN.finditer(text)]
    if DIGIT.search(text):
        found += [(m.start(), 2 if len(DIGIT.findall(m[0])) > 11 else 3, m.end()) for m in NUMBER.finditer(text)]
    if AT.search(text):
        found += [(m.start(), 0, m.end()) for m in SPELLED.finditer(text)]
    return found


def features(text: str, start: int, kind: int, end: int) -> list[float]:
    """Format of a span and of what stands around it."""
    span, before = text[start:end], text[max(0, start - 24):start]
    size = len(span)
    digits = sum(map(span.count, "0123456789"))
    groups = re.findall(r"[0-9]+", span)
    return [kind, size, digits / size, sum(map(str.isupper, span)) / size, len(set(span)) / size,
            sum(not c.isalnum() for c in span) / size, len(groups), max(map(len, groups), default=0),
            len(re.findall(r"[A-Za-z][0-9]|[0-9][A-Za-z]", span)), before[-1:] in ("=", ":", '"', "'"),
            before[-1:].isalnum() or text[end:end + 1].isalnum(), text[end:end + 1] in ('"', "'"),
            bool(HINTS.search(before)), kind == 2 and digits < 20 and _luhn("".join(groups))]


def _credential(text: str, start: int, end: int) -> bool:
    return KEY_ID.match(text[start:end]) is not None or NAMED.search(text[max(0, start - 24):start]) is not None


def rewritten(span: str, kind: int) -> list[str]:
    """Forms of an e-mail address, card or phone number that the plain patterns miss."""
    if kind == 0:
        name, host = span.split("@")
        return [f"{name} [at] {host}", f"{name}(at){host}", f"{name} [at] {host.replace('.', ' [dot] ')}"]
    if kind == 2:
        return [".".join(re.findall("[0-9]{1,4}", "".join(DIGIT.findall(span))))]
    if kind == 3:
        local = COUNTRY.sub("", span, count=1)
        digits = "".join(DIGIT.findall(local))
        return [local, f"{digits[:3]}-{digits[3:6]}-{digits[6:]}", f"0{digits[:3]} {digits[3:]}",
                " ".join(re.findall("[0-9]{1,2}", f"0{digits.lstrip('0')}"))]
    return []


def examples(text: str) -> list[tuple[float, list[float]]]:
    """Labelled features: 1 for personal data, 0 for candidates without any evidence.

    What a plain pattern finds serves in its rewritten forms, each in the place
    of the original, as the trees only ever judge what the patterns miss.
    """
    found, taken = [], bytearray(len(text))
    for start, kind, end in base_spans(text):
        taken[start:end] = b"1" * (end - start)
        before = text[max(0, start - 24):start]
        for form in rewritten(text[start:end], kind):
            place = f"{before}{form}{text[end:end + 1]}"
            found += [(1.0, features(place, s, k, e)) for s, k, e in candidates(place)
                      if k == kind and s >= len(before) and e == len(before) + len(form)]
    return found + [(float(k == 4 and _credential(text, s, e)), features(text, s, k, e))
                    for s, k, e in candidates(text) if not any(taken[s:e])]


def labelled_candidates(documents: DataFrame) -> DataFrame:
    """How often each ``label`` and combination of feature ``bins`` occurs in the texts of all documents.

    Spelled-out addresses without a label are left out, as they may well be personal data.
    """
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(0)):
                found = [(y, x) for text in texts for y, x in examples(text) if y or x[0]]
                if found:
                    x = np.array([x for _, x in found], np.float64)
                    bins = np.stack([np.searchsorted(cuts, column) for cuts, column in zip(CUTS, x.T)], 1)
                    rows, times = np.unique(np.column_stack([[y for y, _ in found], bins]).astype(np.int32),
                                            axis=0, return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(rows[:, 0]), pa.array(list(rows[:, 1:]), pa.list_(pa.int32())), pa.array(times)],
                        ["label", "bins", "times"])

    return (documents.select("text").mapInArrow(label, "label int, bins array<int>, times long")
            .groupBy("label", "bins").agg(F.sum("times").alias("times")))


def _clear(found: DataFrame) -> DataFrame:
    """Labelled candidates without those that may well be personal data and so are no counterexamples.

    These are grouped numbers with the format (kind, size, groups, longest group)
    of a known phone or card number.
    """
    bins = F.col("bins")
    form = F.when(bins[0].isin(2, 3) & (bins[6] > 1), F.array(*(bins[i] for i in (0, 1, 6, 7))))
    found = found.withColumn("form", form)
    known = found.where("label = 1 and form is not null").select("form").distinct()
    return found.where("label = 1").union(found.where("label = 0").join(known, "form", "left_anti").select(found.columns))


class SpanModel(NamedTuple):
    """Boosted trees and, for each kind, the score from which a candidate counts."""

    trees: BoostedTrees
    thresholds: np.ndarray


def fit(documents: DataFrame, precision: float = PRECISION) -> SpanModel:
    """Fit the trees on the candidates of all documents.

    Labels come from the texts: credentials beyond doubt, and what the plain
    patterns find, rewritten in forms that they miss (:func:`examples`).  The
    trees see only format and context, so they carry over to candidates that no
    rule confirms.  Every third candidate is held out to set each kind's
    threshold, the score at which ``precision`` is reached; a kind that never
    reaches it adds nothing, and one without counterexamples counts from 0.5.

    Spark counts how often each combination of feature bins occurs, and the trees
    are fitted on these counts.  While there are over ``MOST_ROWS`` combinations,
    neighbouring bins are merged, so every candidate counts however many there are.
    """
    found = labelled_candidates(documents).persist()
    try:
        clear = _clear(found)
        for halvings in range(7):               # after six, no more than MOST_ROWS combinations exist
            merged = F.transform("bins", lambda b, i: F.when(i.between(GRADED[0], GRADED[-1]), F.shiftright(b, halvings)).otherwise(b))
            table = (clear.groupBy("label", merged.alias("bins")).agg(F.sum("times").alias("times"))
                     .orderBy(F.xxhash64("bins"), "label").limit(MOST_ROWS + 1).toPandas())
            if len(table) <= MOST_ROWS:
                break
    finally:
        found.unpersist()
    trees, thresholds, y = BoostedTrees(), np.full(len(KINDS), np.inf), table.label.to_numpy(np.float64)
    if y.any():
        every = 2 ** halvings
        cuts = [c[every - 1::every] if i in GRADED else c for i, c in enumerate(CUTS)]
        # A bin's highest value stands for it.
        x = np.stack([np.append(c, np.inf)[b] for c, b in zip(cuts, np.stack(table.bins.to_list()).T)], 1)
        ends = table.times.cumsum().to_numpy()
        held = ends // 3 - (ends - table.times.to_numpy()) // 3
        fitted = table.times.to_numpy() - held
        chance = trees.fit(x[fitted > 0], y[fitted > 0], fitted[fitted > 0], cuts).predict(x)
        for kind in range(len(KINDS)):
            own = (held > 0) & (x[:, 0] == (kind if kind < 4 else np.inf))
            thresholds[kind] = calibrated_threshold(chance[own], y[own], held[own], precision)
            if own.any() and y[own].all():
                thresholds[kind] = min(thresholds[kind], 0.5)
    return SpanModel(trees, thresholds)


def _find(text: str, model: SpanModel) -> list[dict]:
    base = base_spans(text)
    spans = [(s, k, e, True, 1.0) for s, k, e in base]
    wide = candidates(text) if np.isfinite(model.thresholds).any() else []
    if wide:
        taken = [(s, e) for s, _, e in base]
        chance = model.trees.predict(np.array([features(text, *c) for c in wide], np.float64))
        sure = chance >= model.thresholds[[kind for _, kind, _ in wide]]
        for i in np.argsort(-chance, kind="stable"):
            start, kind, end = wide[i]
            if sure[i] and all(end <= s or e <= start for s, e in taken):
                taken.append((start, end))
                spans.append((start, kind, end, False, float(chance[i])))
    return [dict(zip(("start", "kind", "end", "base", "score"), (s, KINDS[k], *rest))) for s, k, *rest in sorted(spans)]


def find(text: Column, model: SpanModel) -> Column:
    """Spans of personal data in each whole text, by start and kind.

    Offsets count code points, ends are exclusive.  ``base`` marks what the
    plain patterns find; the others are candidates the trees accept, and these
    overlap neither each other nor a base span.  Null and empty texts have none.
    """
    @F.arrow_udf(SPANS_TYPE)
    def spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                          ("base", pa.bool_()), ("score", pa.float64())])
        for batch in batches:
            for texts in text_slices(batch):
                yield pa.array([_find(text, model) for text in texts], pa.list_(span))
    return spans(text)


def redact(text: Column, model: SpanModel) -> Column:
    """Each whole text with its personal data replaced by the kind in brackets; null stays null."""
    @F.arrow_udf("string")
    def clean(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in text_slices(batch):
                out = []
                for text in texts:
                    parts, free = [], 0
                    for span in _find(text, model):
                        if span["end"] > free:
                            if span["start"] >= free:
                                parts += [text[free:span["start"]], f"[{span['kind'].upper()}]"]
                            free = span["end"]
                    out.append("".join([*parts, text[free:]]) if parts else text)
                yield pa.array(out, pa.string())
    return F.when(text.isNotNull(), clean(text))


def span_report(documents: DataFrame) -> DataFrame:
    """Counts per kind, and base and all spans as ``kind:start:end`` lists, for every document."""
    model = fit(documents)
    line = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("found", lambda s: s["base"])
    count = lambda kind: F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return documents.select("doc_id", find(F.col("text"), model).alias("found")).select(
        "doc_id", *map(count, KINDS[:4]), F.sha2(line(base), 256).alias("base_sha256"), line(F.col("found")).alias("spans"))
