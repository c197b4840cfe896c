import pytest
from pyspark.sql import functions as F

from postwave.llm import mixing


@pytest.mark.parametrize("weights", [{"a": 1}, {"a": 5, "b": 3, "c": 1, "d": 1}, {"a": 97, "b": 2, "c": 1}])
def test_timetable_keeps_every_share(spark, weights):
    rows = mixing.timetable(spark, weights).orderBy("slot").collect()
    period, placed = sum(weights.values()), dict.fromkeys(weights, 0)
    assert [r.slot for r in rows] == list(range(period))
    for row in rows:
        assert row.turn == placed[row.stream]
        assert row.turn * period // row.weight <= row.slot < -(-(row.turn + 1) * period // row.weight)
        placed[row.stream] += 1
        assert all(abs(placed[s] - w * (row.slot + 1) / period) < 1 for s, w in weights.items())


def test_mixture_is_whole_and_on_target(spark):
    rows = ([(i, "big", 10) for i in range(6000)] + [(i, "small", 10) for i in range(6000, 8000)]
            + [(i, None, 10) for i in range(8000, 8100)] + [(3, "big", 10), (None, "other", None)])
    df = spark.createDataFrame(rows, "doc_id long, source string, size int").withColumn("slot", F.lit("kept"))
    got = mixing.mix(df, {"big": 60, "small": 39}, F.col("size"), block=100).collect()
    assert sorted((str(r.doc_id), str(r.source), r.slot) for r in got) == sorted((str(a), str(b), "kept") for a, b, _ in rows)
    assert all(r.mix.release <= r.mix.slot < r.mix.due for r in got)
    until = min(max(r.mix.slot for r in got if r.source == s) for s in ("big", "small"))
    early = [r for r in got if r.mix.slot < until]
    big = sum(r.source == "big" for r in early) / sum(r.source in ("big", "small") for r in early)
    assert big == pytest.approx(60 / 99, abs=0.02)
    starts = {}
    for r in sorted(got, key=lambda r: (r.mix.stream, r.mix.start)):
        assert r.mix.start == starts.get(r.mix.stream, 0) or r.doc_id is None
        starts[r.mix.stream] = r.mix.start + (10 if r.doc_id is not None else 0)


def test_empty_and_weights(documents):
    assert mixing.mix(documents([]), {"web": 3}).count() == 0
    assert mixing.tempered_weights(documents([])) == {}
    assert mixing.schedule(documents([(1, "a"), (2, None)])).count() == 2
    with pytest.raises(ValueError):
        mixing.mix(documents([(1, "a")]), {"web": 0}).count()


def test_thousands_of_sources_keep_their_shares(spark):
    rows = [(i, f"site{i % 3000}", 100) for i in range(12_000)] + [(12_000 + i, "big", 100) for i in range(40_000)]
    df = spark.createDataFrame(rows, "doc_id long, source string, size int")
    weights = mixing.tempered_weights(df)
    got = mixing.mix(df, weights, F.col("size"), block=1000).select("doc_id", "source", "mix.*").toPandas()
    assert sorted(got.doc_id) == list(range(52_000)) and ((got.release <= got.slot) & (got.slot < got.due)).all()
    # 3,000 sources weigh 2 each and the big one 200, so the small ones take 30 of 31 slots until they run out.
    small = got[got.source != "big"]
    early = got[got.slot < small.slot.max() // 2]
    assert (early.source != "big").mean() == pytest.approx(30 / 31, abs=0.01)
    assert early.source.nunique() > 2500


def test_small_sources_keep_within_a_block_of_their_share(spark):
    rows = [(i * 1000 + n, f"site{i}", 60 + n % 80) for i in range(120) for n in range(90 + i % 40)]
    rows += [(10**6 + n, "big", 100) for n in range(9000)]
    df = spark.createDataFrame(rows, "doc_id long, source string, size int")
    block = 1000
    got = mixing.mix(df, mixing.tempered_weights(df), F.col("size"), block).select("source", "size", "mix.*").toPandas()
    assert len(got) == len(rows)
    small = got[got.source != "big"].sort_values(["slot", "start"])
    for _, stream in small.groupby("stream"):
        so_far, total = stream["size"].cumsum(), stream["size"].sum()
        for _, own in stream.groupby("source"):
            ahead = own["size"].cumsum() - so_far[own.index] * own["size"].sum() / total
            assert ahead.abs().max() < block
