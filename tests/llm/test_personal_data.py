import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from postwave.llm import personal_data

# All addresses and numbers here are made up for the test.
HIDDEN = {
    "email": ["jo.doe [at] mail.example.org", "jo.doe(at)example.org", "info [at] example [dot] com"],
    "phone": ["(030) 555-0199", "030-555-0142", "0305 5550177"],
}


@pytest.fixture
def corpus(documents):
    plain = [f"the house of number {i} writes from person{i}@mail{i % 7}.example.com and calls "
             f"+1 ({200 + i}) 555-{1000 + 7 * i} on 2024-03-{10 + i % 20} about order {10 ** 9 + 7919 * i}" for i in range(150)]
    hidden = [f"please write or call {x} for more" for forms in HIDDEN.values() for x in forms]
    return documents(list(enumerate(plain + hidden)))


def test_forms_that_no_pattern_finds_are_reported_and_redacted(corpus):
    model = personal_data.fit(corpus)
    rows = corpus.select("doc_id", "text", personal_data.find(F.col("text"), model).alias("found"),
                         personal_data.redact(F.col("text"), model).alias("clean")).orderBy("doc_id").collect()
    want = [(kind, x) for kind, forms in HIDDEN.items() for x in forms]
    assert [[(s.kind, r.text[s.start:s.end]) for s in r.found] for r in rows[150:]] == [[w] for w in want]
    assert [r.clean for r in rows[150:]] == [f"please write or call [{kind.upper()}] for more" for kind, _ in want]
    assert all([s.kind for s in r.found] == ["email", "phone"] for r in rows[:150])      # no date, no order number


def test_ends_of_sentences_are_no_addresses():
    assert not [c for c in personal_data.candidates("we looked (at) home. Then we left (at) 10.30") if c[1] == 0]


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def base_by_hand(text):
    rules = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s, d: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s, d: all(len(p.lstrip("0")) < 4 and int(p[-3:]) < 256 for p in s.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda s, d: 12 <= len(d) <= 19 and luhn(d)),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s, d: 9 <= len(d) <= 15)]
    found = [(m.start(), n, kind, m.end()) for n, (kind, rule, holds) in enumerate(rules)
             for m in re.finditer(rule, text or "") if holds(m[0], re.sub("[^0-9]", "", m[0]))]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_base_spans_are_those_of_the_plain_rules(documents):
    pick = random.Random(1)
    parts = [*"0123456789.@+- ()aZ_%é", "4111 1111 1111 1111", "+49 30 1234567", "10.0.0.255", "a.b@c.de", "\n", "256."]
    texts = ["".join(pick.choices(parts, k=pick.randrange(60))) for _ in range(3000)]
    texts += [None, "", "0" * 6000 + "1.2.3.4", "1" * 5000, "." * 9000 + "@" * 9000, "a@" * 5000 + "b.c"]
    got = {r.doc_id: r for r in personal_data.span_report(documents(enumerate(texts))).collect()}
    for i, text in enumerate(texts):
        spans = base_by_hand(text)
        counts = [sum(kind == k for kind, *_ in spans) for k in ("email", "ip", "card", "phone")]
        line = ",".join(f"{k}:{s}:{e}" for k, s, e in spans)
        assert [got[i].n_email, got[i].n_ip, got[i].n_card, got[i].n_phone] == counts
        assert got[i].base_sha256 == hashlib.sha256(line.encode()).hexdigest()
        assert set(line.split(",")) - {""} <= set(got[i].spans.split(","))


def test_one_candidate_and_no_documents(documents):
    made_up = "password=abcdefghijklmnopqrst"
    assert personal_data.span_report(documents([(1, made_up)])).count() == 1
    assert personal_data.span_report(documents([])).count() == 0


def test_every_document_counts_towards_the_model(documents):
    made_up = "password=abcdefghijklmnopqrst"
    found = personal_data.labelled_candidates(documents((i, made_up) for i in range(9000)))
    assert [(r.label, r.times) for r in found.collect()] == [(1, 9000)]


def test_merged_bins_still_tell_hidden_forms(corpus, monkeypatch):
    monkeypatch.setattr(personal_data, "MOST_ROWS", 40)
    found = corpus.where("doc_id >= 150").select(personal_data.find(F.col("text"), personal_data.fit(corpus)).alias("found"))
    assert found.where("exists(found, s -> s.kind = 'email')").count() == len(HIDDEN["email"])
