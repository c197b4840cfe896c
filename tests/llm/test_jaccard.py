import random

from postwave.llm.jaccard import similar_documents
from postwave.operators import components
from postwave.sources.workspace import written


def shingles(text, size=4):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def by_hand(texts, percent=85):
    sets = {i: shingles(t) for i, t in texts.items()}
    root = {i: i for i in texts}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i
    for i in texts:
        for j in texts:
            if i < j and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((top(i), top(j)))
                root[b] = a
    return {(i, len(sets[i]), top(i)) for i in texts}


def with_changes(pick, text, changes):
    words = text.split(" ")
    for _ in range(changes):
        words[pick.randrange(len(words))] = f"new{pick.random()}"
    return " ".join(words)


def test_groups_equal_a_comparison_of_all_pairs(documents):
    pick = random.Random(5)
    words = [f"Word{i}é" for i in range(300)]
    texts = [None, "", " \t\n", "one", "ONE ", "one two three", "one two three four", "ONE two three four"]
    passage = " ".join(pick.choices(words, k=60))
    for length in (5, 30, 200, 1000):
        for _ in range(4):
            base = " ".join(pick.choices(words, k=length)) + " " + passage      # a passage that many documents share
            texts += [base, base.upper(), *(with_changes(pick, base, pick.randrange(12)) for _ in range(4))]
            texts += [f"{base} {base}", f"{passage} {passage}"]
    pick.shuffle(texts)
    texts = dict(enumerate(texts))
    for block_entries in (10_000_000, 2000):
        got = similar_documents(documents(texts.items()), block_entries=block_entries)
        assert {tuple(r) for r in got.collect()} == by_hand(texts)


def test_many_near_copies_of_one_text(documents):
    pick = random.Random(6)
    base = " ".join(f"w{i}" for i in range(150))
    texts = dict(enumerate(with_changes(pick, base, pick.randrange(7)) for _ in range(150)))
    got = similar_documents(documents(texts.items()))
    assert {tuple(r) for r in got.collect()} == by_hand(texts)


def test_repeated_rows_null_ids_and_empty_tables(documents):
    text = "a text of six short words"
    got = similar_documents(documents([(3, text), (3, text), (2, text), (None, text), (None, None), (9, None)]))
    assert sorted((tuple(r) for r in got.collect()), key=str) == sorted(
        [(3, 3, 2), (3, 3, 2), (2, 3, 2), (None, 3, 2), (None, 0, None), (9, 0, 9)], key=str)
    assert similar_documents(documents([])).collect() == []


def test_a_star_of_links_is_merged_in_two_rounds(spark, monkeypatch):
    rounds = []
    monkeypatch.setattr(components, "written", lambda spark, df, path: rounds.append(path) or written(spark, df, path))
    found = components.connected_components(spark.range(1, 1000).selectExpr("id AS a", "500L AS b")).collect()
    assert len({r.node for r in found}) == 999 and len({r.root for r in found}) == 1
    assert sum("/moves-" in path for path in rounds) == 2
