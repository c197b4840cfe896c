import random
import re
from collections import Counter, defaultdict

from postwave.llm.phrases import top_phrases


def by_hand(rows, most, support):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in range(1, 6):
                counts[lang].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, own in counts.items():
        frequent = {p: a for p, a in own.items() if a >= support and len(p) > 1}
        within = {q for p, a in frequent.items() for n in range(2, len(p)) for i in range(len(p) - n + 1)
                  if own[q := p[i:i + n]] == a}
        scored = []
        for p, a in frequent.items():
            if p not in within:
                cuts = [(1000 * a * totals[lang] // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:most], 1):
            out.append((lang, rank, p.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def corpus(pick):
    words = [f"w{i}" for i in range(60)] + ["Été", "日本", "a", "-"]
    fixed = [" ".join(pick.choices(words, k=pick.randrange(2, 9))) for _ in range(30)]
    rows = [(None, "en"), ("", "en"), (" \t", None), ("...", "EN"), ("x" * 70_000, "en"), ("one two " * 30_000, "fr")]
    for i in range(400):
        parts = pick.choices(fixed, k=5) + [" ".join(pick.choices(words, weights=range(64, 0, -1), k=30))]
        pick.shuffle(parts)
        text = "".join(p + pick.choice([" ", ". ", ",", "\n", "\t", " ! "]) for p in parts)
        rows.append((text.upper() if i % 7 == 0 and "É" not in text else text, pick.choice(["en", "en", "EN", "de", None])))
    return rows


def test_phrases_equal_full_counts(spark):
    rows = corpus(random.Random(8))
    docs = spark.createDataFrame([(t, x, i) for i, (t, x) in enumerate(rows)], "text string, lang string, n long").repartition(3)
    got = top_phrases(docs, most=2000, support=10)
    assert sorted(tuple(r) for r in got.collect()) == by_hand(rows, 2000, 10)


def test_growth_ends_once_the_best_are_settled(spark):
    rows = corpus(random.Random(9))
    docs = spark.createDataFrame(rows, "text string, lang string")
    got = top_phrases(docs, most=5, support=8, wave=2500)
    assert sorted(tuple(r) for r in got.collect()) == by_hand(rows, 5, 8)


def test_nothing_to_find(spark):
    assert top_phrases(spark.createDataFrame([], "text string, lang string")).collect() == []
    assert top_phrases(spark.createDataFrame([("once only", "en"), (None, None)], "text string, lang string")).collect() == []
