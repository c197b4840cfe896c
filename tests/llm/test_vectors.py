import math
import random

import pytest
from pyspark.sql import functions as F

from postwave.llm import ball_tree, posting_lists, vectors


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("vector", F.lit("a clash"))


def brute(rows, score, k=5):
    """Each query's best ids; scores may repeat, ids may not."""
    return {q: sorted({(-score(a, b), i) for i, b in rows if i != q})[:k] for q, a in rows if q % 50 == 0}


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(4)
    vector = lambda: [pick.randint(-999, 999) / 512 for _ in range(12)]
    good = [(i, vector()) for i in range(700)]
    return good + [(800 + i, good[3][1]) for i in range(60)]


ODD = [(900, None), (950, [None] * 12), (951, [math.inf] * 12), (952, [math.nan] * 12), (953, []), (None, [1.0] * 12)]


def test_exact_search_equals_brute_force(spark, rows, monkeypatch):
    monkeypatch.setattr(ball_tree, "LEAF_ROWS", 16)
    monkeypatch.setattr(ball_tree, "BLOCK_ROWS", 200)
    got = ball_tree.whole_number_neighbours(table(spark, rows + ODD + rows[:1])).collect()
    whole = [(i, [math.floor(256 * x) for x in v]) for i, v in rows]
    want = brute(whole, lambda a, b: sum(x * y for x, y in zip(a, b)))
    assert {(r.query_id, r.rank): (-r.score, r.vec_id) for r in got} == {
        (q, n): best for q, found in want.items() for n, best in enumerate(found, 1)}


def test_posting_lists_find_nearly_all(spark, rows):
    cosine = lambda a, b: sum(x * y for x, y in zip(a, b)) / math.sqrt(sum(x * x for x in a) * sum(y * y for y in b))
    got = posting_lists.nearest_neighbours(table(spark, rows + ODD + [(1000, [0.0] * 12)])).collect()
    want = {q: {i for _, i in found} for q, found in brute(rows, cosine).items()}
    found = {q: {r.vec_id for r in got if r.query_id == q} for q in want}
    assert {r.query_id for r in got} == set(want) and all(len(f) == 5 for f in found.values())
    assert sum(len(want[q] & found[q]) for q in want) >= 0.9 * sum(map(len, want.values()))
    by_id = dict(rows)
    assert all(r.score == pytest.approx(cosine(by_id[r.query_id], by_id[r.vec_id]), abs=1e-12) for r in got)


def test_repeated_rows_crowd_no_neighbour_out(spark, rows, monkeypatch):
    monkeypatch.setattr(ball_tree, "LEAF_ROWS", 16)
    repeated = rows[:100] + [(99, [3.0] * 12)] * 6 + [(98, [2.0] * 12)] * 9
    once = {(i, tuple(v)) for i, v in repeated}
    for search, by in ((ball_tree.whole_number_neighbours, 256), (posting_lists.nearest_neighbours, None)):
        got = search(table(spark, repeated)).collect()
        assert {q: sum(r.query_id == q for r in got) for q in (0, 50)} == {0: 5, 50: 5}
        if by:
            whole = [(i, [math.floor(by * x) for x in v]) for i, v in once]
            want = brute(whole, lambda a, b: sum(x * y for x, y in zip(a, b)))
            assert {(r.query_id, -r.score) for r in got} == {(q, score) for q, best in want.items() for score, _ in best}


def test_small_tables(spark):
    for search in (ball_tree.whole_number_neighbours, posting_lists.nearest_neighbours):
        assert search(table(spark, [])).count() == 0
        assert [r.vec_id for r in search(table(spark, [(0, [1.0, 2.0]), (7, [2.0, 1.0])])).collect()] == [7]
    assert vectors.usable(table(spark, ODD)).count() == 0
