import random

import pytest
import xxhash
from pyspark.sql import functions as F

from postwave.llm import simhash
from postwave.operators.components import connected_components


def by_hand(text, size=3):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    runs = [b" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_by_hand(prints, distance=2):
    root = {i: i for i in prints}
    for _ in prints:
        for i, a in prints.items():
            root[i] = min([root[i], *(root[j] for j, b in prints.items() if (a ^ b).bit_count() <= distance)])
    return root


def test_report_equals_the_rule(documents):
    pick = random.Random(3)
    words = [f"W{i}é" if i % 9 == 0 else f"Word{i}" for i in range(400)]
    base = " ".join(pick.choices(words, k=300))
    texts = [base, base.replace("Word1 ", "other ", 1), base.upper(), base + " end", None, "", " \n\t", "one", "ONE",
             "one two", *(" ".join(pick.choices(words, k=k)) for k in (2, 3, 50, 5000))]
    prints = {i: by_hand(t) for i, t in enumerate(texts)}
    roots = groups_by_hand(prints)
    got = simhash.group_report(documents(enumerate(texts))).collect()
    assert {tuple(r) for r in got} == {(i, f"{prints[i]:016x}", roots[i]) for i in prints}
    kept = simhash.drop_near_duplicates(documents(list(enumerate(texts)) + [(0, base), (None, base)]))
    assert sorted(r.doc_id for r in kept.where("doc_id IS NOT NULL").collect()) == sorted(set(roots.values()))
    assert kept.where("doc_id IS NULL").count() == 1
    assert simhash.group_report(documents([])).count() == 0


@pytest.mark.parametrize("distance", [0, 1, 2])
@pytest.mark.parametrize("long_list", [1, 64])
def test_long_lists_keep_every_group(spark, distance, long_list):
    pick = random.Random(8)
    prints = {0, 2 ** 64 - 1}
    for _ in range(4):
        start = pick.getrandbits(64)
        for _ in range(25):
            start ^= 1 << pick.randrange(64) | 1 << pick.randrange(64)
            prints.add(start)
    signed = {p - (p >> 63 << 64) for p in prints}
    table = spark.createDataFrame([(p,) for p in signed], "print long")
    roots = connected_components(simhash._linked(table, distance, long_list)).collect()
    found = {}
    for row in roots:
        found.setdefault(row.root, set()).add(row.node)
    unsigned = {p: p % 2 ** 64 for p in signed}
    expected = {}
    for node, root in groups_by_hand(unsigned, distance).items():
        expected.setdefault(root, set()).add(node)
    assert {frozenset(g) for g in found.values()} == {frozenset(g) for g in expected.values() if len(g) > 1}


def test_components_of_a_long_chain(spark):
    links = spark.range(500).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    roots = connected_components(links.union(spark.createDataFrame([(900, 901), (5, 5)], links.schema))).collect()
    assert len(roots) == 503 and len({r.root for r in roots}) == 2
