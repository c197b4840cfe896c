import hashlib
import random

import pytest

from postwave.llm import repeats


def by_hand(texts, size=100):
    seen, out = {}, {}
    for doc in sorted(texts):
        data = (texts[doc] or "").encode()
        for i in range(len(data) - size + 1):
            seen.setdefault(data[i:i + size], (doc, i))
        gone = bytearray(len(data))
        for i in range(len(data) - size + 1):
            if seen[data[i:i + size]] < (doc, i):
                gone[i:i + size] = b"\1" * size
        kept = bytes(b for b, g in zip(data, gone) if not g)
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[doc] = (doc, len(data), sum(gone), runs, hashlib.sha256(kept).hexdigest())
    return out


@pytest.mark.parametrize("shard_strings", [5000, 3])      # with 3, most anchors have too many strings for a shard
def test_report_equals_every_window_compared(documents, monkeypatch, shard_strings):
    pick = random.Random(6)
    words = lambda n: " ".join("".join(pick.choices("abcdeé", k=pick.randint(1, 8))) for _ in range(n))
    shared = [words(40) for _ in range(4)] + [words(14)[:99]]
    texts = {i: words(pick.randint(0, 60)) + pick.choice(shared) + words(pick.randint(0, 30)) + pick.choice(shared)
             for i in range(60)}
    texts |= {60: texts[3], 61: texts[3] + "!", 62: None, 63: "", 64: "a" * 700, 65: "ab" * 90, 66: "a" * 120,
              67: "a" * 99, 68: texts[5][7:], 69: "x" + shared[0][:100], 70: shared[0][1:100]}
    monkeypatch.setattr(repeats, "SHARD_STRINGS", shard_strings)
    rows = list(texts.items())
    pick.shuffle(rows)
    got = repeats.removal_report(documents(rows)).collect()
    assert {r.doc_id: tuple(r) for r in got} == by_hand(texts)


def test_rows_without_id_and_empty_table(documents):
    rows = repeats.remove_repeats(documents([(None, "z" * 300), (None, None), (1, "a")])).collect()
    assert sorted((r.text or "").encode() for r in rows) == sorted(bytes(r.kept) for r in rows)
    assert repeats.removal_report(documents([])).count() == 0


def test_runs_do_not_depend_on_where_a_text_is_cut(monkeypatch):
    text = bytes(random.Random(2).choices(b"ab ", k=2000))
    whole = [set(zip(k.tolist(), (f + w).tolist())) for k, _, f, _, w in repeats._runs(text)]
    monkeypatch.setattr(repeats, "PIECE_BYTES", 300)
    pieces = [set(zip(k.tolist(), (f + w).tolist())) for k, _, f, _, w in repeats._runs(text)]
    assert whole[0] <= set().union(*pieces)
    monkeypatch.undo()
    for keys, strings, first, _, windows in repeats._runs(text + text):
        place = {}
        for key, string, at, size in zip(keys, strings, first, windows):
            data = (text + text)[at:at + size + repeats.WINDOW - 1]
            assert place.setdefault(string, data) == data
        assert len(place) < len(first)
