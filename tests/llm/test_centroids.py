import hashlib
import math
import random

from postwave.llm.centroids import cluster_report

NAN, INF = float("nan"), float("inf")


def by_hand(rows, k=16, rounds=3):
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows
            if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    start = sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in start[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        own = [[] for _ in centroids]
        for _, v in kept:
            own[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(vs) for x in zip(*vs)] if vs else c for vs, c in zip(own, centroids)]
    found = [(i, *nearest(v)) for i, v in kept]
    inertia = [sum(d for _, d, n in found if n == c) for c in range(len(centroids))]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, n, d, inertia[n], sum(inertia), digests[n]) for i, d, n in found)


def table(spark, rows):
    return spark.createDataFrame([(v, i, "x") for i, v in rows], "embedding array<float>, vec_id long, cluster string")


def test_clusters_equal_plain_arithmetic(spark):
    pick = random.Random(4)
    centres = [[pick.uniform(-1, 1) for _ in range(64)] for _ in range(9)]
    rows = [(i, [round((x + pick.gauss(0, 0.2)) * 256) / 256 for x in pick.choice(centres)]) for i in range(700)]
    rows += [(i, rows[0][1]) for i in range(1000, 1040)] + [rows[3]] * 3 + [(5000, [0.0] * 64)]
    rows += [(2000, None), (2001, []), (2002, [1.0] * 63), (2003, [1.0] * 63 + [None]), (2004, [1.0] * 63 + [NAN]),
             (2005, [-INF] + [0.0] * 63), (3, [0.5] * 64)]
    got = cluster_report(table(spark, rows).repartition(3))
    assert sorted(tuple(r) for r in got.collect()) == by_hand(rows)


def test_few_and_no_vectors(spark):
    rows = [(i, [float(i)] * 64) for i in range(5)]
    assert sorted(tuple(r) for r in cluster_report(table(spark, rows)).collect()) == by_hand(rows)
    assert cluster_report(table(spark, [])).collect() == []
    assert cluster_report(table(spark, [(1, None)])).collect() == []
