import hashlib
import random
import tracemalloc

import pytest
import tiktoken
from pyspark.sql import functions as F

from postwave.llm import byte_bpe

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks()


@pytest.fixture(scope="module")
def reference(ranks):
    return tiktoken.Encoding("same", pat_str=SPLIT, mergeable_ranks=byte_bpe.Vocabulary(ranks).ranks,
                             special_tokens={})


def test_equals_the_reference_encoding(ranks, reference):
    pick = random.Random(5)
    parts = [*"ab 's't're'll'dvm 12 \n\t!?é漢😀.　\xa0", "'re", "'ll", " '", "  ", "<|endoftext|>"]
    texts = ["".join(pick.choices(parts, k=pick.choice([0, 1, 2, 5, 40, 300]))) for _ in range(3000)]
    texts += ["z" * 50_000 + "'s", "", "it's'll  'tis\n's "]
    vocab = byte_bpe.Vocabulary(ranks)
    for i in range(0, len(texts), 13):
        tokens = vocab.encode(texts[i:i + 13])
        assert tokens.field("ids").to_pylist() == [reference.encode_ordinary(t) for t in texts[i:i + 13]]
        assert vocab.decode(tokens).to_pylist() == [t.encode() for t in texts[i:i + 13]]


def test_columns_round_trip(documents, ranks, reference):
    texts = ["Don't stop", None, "", "naïve 数字 123", "Don't stop", "word " * 30_000]
    df = documents(enumerate(texts)).withColumn("ids", F.lit("another column of that name"))
    both = df.select("doc_id", byte_bpe.encode(F.col("text"), ranks).alias("t"))
    rows = both.select("doc_id", "t", byte_bpe.decode(F.col("t"), ranks).alias("back")).collect()
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.t.ids == reference.encode_ordinary(text)
        assert bytes(row.back) == text.encode()
        assert row.t.ends[-1:] == [len(text.encode())] * bool(text)


def test_digests(documents, ranks, reference):
    got = byte_bpe.token_digests(documents([(7, "one two"), (8, None)]), ranks).collect()
    ids = reference.encode_ordinary("one two")
    digest = lambda data: hashlib.sha256(data).hexdigest()
    assert {tuple(r) for r in got} == {
        (7, len(ids), digest(" ".join(map(str, ids)).encode()), digest(b"one two")),
        (8, 0, digest(b""), digest(b"")),
    }
    assert byte_bpe.token_digests(documents([]), ranks).count() == 0


def test_letters_and_numbers_are_those_of_the_library(reference, ranks):
    vocab, points = byte_bpe.Vocabulary(ranks), [c for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    for i in range(0, len(points), 50_000):
        texts = ["".join(f"{chr(c)}'s{chr(c)}1 " for c in points[j:j + 500]) for j in range(i, min(i + 50_000, len(points)), 500)]
        assert vocab.encode(texts).field("ids").to_pylist() == reference.encode_ordinary_batch(texts)


def test_classes_of_code_points_take_little_memory():
    tracemalloc.start()
    try:
        byte_bpe.point_classes.__wrapped__()
        assert tracemalloc.get_traced_memory()[1] < 40_000_000
    finally:
        tracemalloc.stop()
