from itertools import product
from zlib import crc32

import numpy as np
from pyspark.sql import functions as F

from postwave.llm import language


def test_rare_languages_are_learned(spark):
    rows = [(i, f"the cat and the dog of house {i} were here with all of the others", "en") for i in range(6000)]
    rows += [(6000 + i, f"kissa ja koira talossa {i} olivat täällä kaikkien muiden kanssa", "fi") for i in range(3)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(df)
    assert model.languages == ["en", "fi"]
    found = df.where("doc_id >= 5990").select("lang", language.predict(F.col("text"), model).alias("p"))
    assert found.where("lang = p.lang").count() == 13


ENGLISH = "the cat and the dog of this house were here with all of the others"
FINNISH = "kissa ja koira olivat täällä talossa kaikkien muiden kanssa eilen illalla"


def labelled(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def bilingual(spark):
    return language.fit(labelled(spark, [(i, ENGLISH, "en") for i in range(20)] + [(20 + i, FINNISH, "fi") for i in range(20)]))


def test_marginals_equal_a_sum_over_all_labellings():
    random = np.random.default_rng(5)
    model = language.LanguageModel(["a", "b", "c"])
    model.moves = random.normal(size=(3, 3)).astype(np.float32)
    scores = random.normal(size=(9, 3)).astype(np.float32)
    chains = np.full((3, language.CHAIN), -1)
    for row, words in enumerate(([0, 1, 2, 3, 4], [5], [6, 7, 8])):
        chains[row, :len(words)] = words
    found, moved = model.marginals(scores, chains, pairs=True)
    moves = np.zeros((3, 3))
    for row, chain in enumerate(chains):
        words = chain[chain >= 0]
        paths = list(product(range(3), repeat=len(words)))
        odds = np.exp([sum(scores[w, y] for w, y in zip(words, path)) + sum(model.moves[a, b] for a, b in zip(path, path[1:]))
                       for path in paths])
        odds /= odds.sum()
        for place in range(len(words)):
            exact = [sum(o for o, path in zip(odds, paths) if path[place] == y) for y in range(3)]
            np.testing.assert_allclose(found[place, row], exact, atol=1e-5)
        for o, path in zip(odds, paths):
            for a, b in zip(path, path[1:]):
                moves[a, b] += o
    np.testing.assert_allclose(moved, moves, atol=1e-4)


def test_words_of_a_text_that_switches_languages(spark):
    text = " ".join(ENGLISH.split()[:8] + FINNISH.split()[:8])
    rows = labelled(spark, [(1, text, None), (2, None, None), (3, "12 !", None)])
    words = {r.doc_id: r.words for r in rows.select("doc_id", language.label_words(F.col("text"), bilingual(spark)).alias("words")).collect()}
    assert [w.word for w in words[1]] == text.split()
    assert [w.lang for w in words[1]] == ["en"] * 8 + ["fi"] * 8
    assert words[2] == words[3] == []


def test_texts_without_letters_are_unknown_and_long_ones_are_read_to_the_end(spark):
    long = ENGLISH + (" " + FINNISH) * 20_000
    rows = labelled(spark, [(1, None, "en"), (2, "", "en"), (3, "12_3 !?\n", "fi"), (4, ENGLISH, None), (5, long, None), (5, long, None)])
    found = [tuple(r.p) for r in rows.select(language.predict(F.col("text"), bilingual(spark)).alias("p")).collect()]
    assert found[:3] == [("und", 0.0)] * 3
    assert [lang for lang, _ in found[3:]] == ["en", "fi", "fi"] and found[4] == found[5]
    assert all(0.5 < score <= 1 for _, score in found[3:])


def test_held_out_documents_are_not_learned_from(spark):
    apart = [i for i in range(400) if crc32(str(i).encode()) % 4 == 2]
    rows = [(i, FINNISH, "fi") if i in apart else (i, ENGLISH, "en") for i in range(400)]
    report = language.language_report(labelled(spark, rows)).collect()
    assert {r.doc_id for r in report if r.held_out} == set(apart) and len(report) == 400
    assert {r.lang_pred for r in report} == {"en"}
    assert language.language_report(labelled(spark, rows).limit(0)).count() == 0
    assert {r.lang_pred for r in language.language_report(labelled(spark, [(1, ENGLISH, None)])).collect()} == {"und"}
