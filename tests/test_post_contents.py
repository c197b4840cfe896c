"""Campaigns, trends, late arrivals and field profiles against plain Python over the same posts."""

import collections
import datetime
import itertools
import json
import os
import unicodedata

import pytest

import model
from postwave.operators.fields import field_profile
from postwave.operators.lateness import incomplete_answers, nowcast_buckets
from postwave.operators.query import parse_requests
from postwave.operators.texts import coordinated_authors, trending_words
from postwave.plans import posts as jobs
from postwave.sources.tables import read_table

UTC = datetime.timezone.utc
START = datetime.datetime(2026, 3, 2, tzinfo=UTC)
TEXTS = {"twitter": ["text"], "facebook": ["message"], "instagram": ["caption", "text"], "youtube": ["snippet", "title"]}
POSTS = "social_media string, user_id string, event_time timestamp, text string"


def rows(df):
    return [tuple(model.utc(v) if isinstance(v, datetime.datetime) else v for v in r) for r in df.collect()]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def records(folder):
    return model.topic_records(os.path.join(folder, "post_messages.parquet"))


@pytest.fixture(scope="module")
def posts(records):
    found = model.normalized(records)
    for p in found:
        text = json.loads(p["value"])
        for key in TEXTS[p["social_media"]]:
            text = text.get(key) if isinstance(text, dict) else None
        p["text"] = text if isinstance(text, str) else None
    return found


def linked_authors(posts):
    """Rows of the campaign report, found by comparing all posts of a text."""
    by_text = collections.defaultdict(set)
    for platform, user, at, text in posts:
        words = (text or "").lower().split()
        if len(words) >= 5 and user is not None and (platform, user) != ("youtube", "unknown"):
            by_text[" ".join(words)].add(((platform, user), at))
    texts, group = collections.defaultdict(set), {}
    for text, seen in by_text.items():
        for (a, s), (b, t) in itertools.combinations(seen, 2):
            if a != b and abs(s - t) <= datetime.timedelta(hours=1):
                texts[a].add(text)
                texts[b].add(text)
                both = group.get(a, {a}) | group.get(b, {b})
                group.update(dict.fromkeys(both, both))
    return {(*a, ":".join(min(group[a])), len(group[a]), len(texts[a])) for a in texts}


def test_coordinated_authors(spark, folder, posts):
    got = rows(jobs.coordinated_authors(spark, folder))
    want = linked_authors([(p["social_media"], p["user_id"], p["event_time"], p["text"]) for p in posts])
    assert set(got) == want and len(got) == len(want)


def test_campaigns_at_the_edges_of_an_hour(spark):
    # Posts made up for this test: three groups of authors, each with four texts of its own.
    made = []
    for i in range(240):
        at = START + datetime.timedelta(seconds=(i * 7919) % 90_000 // 600 * 600)
        user = [None, "unknown", "a", "b", "c"][i * i // 12 % 5]
        made.append((("twitter", "facebook", "youtube")[i % 3], user and f"{user}{i % 12 // 4 or ''}", at,
                     f"Buy  now and\tsave {'money ' * (i % 12 + 1)}"))
    made += [("twitter", "x", START, "too few words"), ("facebook", "y", START, "too few words"), ("twitter", "z", START, None)]
    got = rows(coordinated_authors(spark.createDataFrame(made, POSTS)))
    assert set(got) == linked_authors(made) and len({r[2] for r in got}) > 1


def words_of(text):
    kept = " ".join(piece for piece in (text or "").split() if "://" not in piece)
    found, run = set(), ""
    for i, c in enumerate(kept + " "):
        if c == "_" or unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd":
            run += c
        elif run:
            mark = kept[i - len(run) - 1:i - len(run)]
            if any(unicodedata.category(x)[0] == "L" for x in run):
                found.add(((mark if mark in ("#", "@") else "") + run).lower())
            run = ""
    return found


def test_trending_words(spark, folder, posts):
    users = collections.defaultdict(lambda: collections.defaultdict(set))
    for p in posts:
        for word in words_of(p["text"]):
            users[p["event_time"].date()][word].add((p["social_media"], p["user_id"]))
    want = set()
    for day, words in users.items():
        week = [users[d] for d in (day - datetime.timedelta(days=n) for n in range(1, 8)) if d in users]
        rising = []
        for word, who in words.items():
            previous = max((len(d[word]) for d in week if word in d), default=0)
            if len(who) > previous:
                rising.append((previous - len(who), -len(who), word, previous))
        want |= {(day, i + 1, word, -n, previous) for i, (_, n, word, previous) in enumerate(sorted(rising)[:10])}
    got = rows(jobs.trending_words(spark, folder))
    assert set(got) == want and len(got) == len(want)


def test_words_keep_their_marks_and_links_are_left_out(spark):
    made = [("twitter", None, START, "#Launch launch, launch http://launch.example/x 2026 v2_ ##a@b"), ("twitter", None, START, "LAUNCH"),
            ("facebook", None, START, "launch"), ("facebook", "a", START, None), ("facebook", "a", START, "")]
    got = [(r.word, r.authors) for r in trending_words(spark.createDataFrame(made, POSTS)).orderBy("rank").collect()]
    assert got == [("launch", 2), ("#a", 1), ("#launch", 1), ("@b", 1), ("v2_", 1)]


def test_nowcast_is_nearer_than_the_posts_seen(spark, data_dir):
    posts = jobs.posts(spark, os.path.join(data_dir, "sf0.1")).cache()
    now = nowcast_buckets(posts)
    sums = now.groupBy("social_media").sum("seen", "estimate", "final").collect()
    judged = [(seen, estimate, final) for _, seen, estimate, final in sums if final - seen >= 100]
    assert judged and all(abs(estimate - final) <= (final - seen) / 2 for seen, estimate, final in judged)
    assert now.where("estimate IS NULL OR estimate < seen").isEmpty()
    cut = datetime.datetime(2026, 3, 12, 9, 35, tzinfo=UTC)
    ended = "timestamp <= timestamp '2026-03-12 09:30:00+00:00'"
    then = nowcast_buckets(posts.where(posts.arrival_ts < cut)).where(ended).drop("final")
    assert sorted(rows(then)) == sorted(rows(now.where(ended).drop("final")))
    posts.unpersist()


def test_incomplete_answers(spark, folder, posts):
    requests = read_table(spark, folder, "range_requests")
    valid = {r.request_id: r for r in parse_requests(requests).where("error IS NULL").collect()}
    want = {}
    for r in requests.collect():
        want[r.request_id] = (None,) * 4
        if v := valid.get(r.request_id):
            now = model.utc(r.received_at)
            held = [p for p in posts if p["social_media"] == v.platform
                    and model.utc(v.start_ts) <= p["timestamp"] <= model.utc(v.end_ts)]
            n = sum(p["arrival_ts"] <= now for p in held)
            late = [p["arrival_ts"] for p in held if p["event_time"] <= now < p["arrival_ts"]]
            want[r.request_id] = (n, len(late), len(late) / (n + len(late)) if n + len(late) else None, max(late, default=None))
    got = rows(jobs.incomplete_answers(spark, folder))
    assert {r[0]: r[1:] for r in got} == want and len(got) == len(want)


def test_answers_in_the_very_second_of_a_request(spark):
    made, asked = [], []
    for i in range(400):                                      # arrivals before, within and after the requests' seconds
        at = START + datetime.timedelta(seconds=i * 37 % 4000)
        made.append(("twitter", at, at - datetime.timedelta(seconds=at.second, minutes=at.minute % 5),
                     at + datetime.timedelta(microseconds=(i * i * 911_003) % 900_000_000 - 30_000_000)))
    for i in range(40):
        begin, end = (START + datetime.timedelta(minutes=m) for m in (i % 7 * 3, 20 + i * 5 % 60))
        body = {"social_media": "twitter", "start": f"{begin:%Y-%m-%d %H:%M}", "end": f"{end:%Y-%m-%d %H:%M}"}
        asked.append((i, made[i * 9][3] + datetime.timedelta(microseconds=i % 3 - 1), json.dumps(body), begin, end))
    posts = spark.createDataFrame(made, "social_media string, event_time timestamp, timestamp timestamp, arrival_ts timestamp")
    requests = spark.createDataFrame([r[:3] for r in asked], "request_id long, received_at timestamp, body string")
    want = {}
    for i, now, _, begin, end in asked:
        held = [(at, arrival) for _, at, bucket, arrival in made if begin <= bucket <= end]
        late = [arrival for at, arrival in held if at <= now < arrival]
        want[i] = (sum(arrival <= now for _, arrival in held), len(late), max(late, default=None))
    assert {r[0]: (r[1], r[2], r[4]) for r in rows(incomplete_answers(requests, posts))} == want
    nothing = rows(incomplete_answers(requests, posts.limit(0)))
    assert len(nothing) == 40 and {r[1:] for r in nothing} == {(0, 0, None, None)}


def profile_of(records):
    held, total = collections.defaultdict(list), collections.Counter()
    names = {dict: "object", list: "array", str: "string", int: "number", float: "number", bool: "boolean", type(None): "null"}

    def walk(path, value):
        yield path, names[type(value)]
        inner = [(f"{path}.{k}", v) for k, v in value.items()] if isinstance(value, dict) else \
            [(f"{path}[]", v) for v in value] if isinstance(value, list) else []
        for below in inner:
            yield from walk(*below)
    for r in records:
        try:
            document = model.strict_json(r["value"])
        except Exception:
            continue
        target = document.get("crawler_target") if isinstance(document, dict) else None
        tag = target.get("specific_resource_type") if isinstance(target, dict) else None
        tag = tag if isinstance(tag, str) else None
        total[tag] += 1
        for found in set(walk("$", document)):
            held[tag, *found].append(r["arrival_ts"])
    return {(*key, len(seen), len(seen) / total[key[0]], min(seen), max(seen)) for key, seen in held.items()}


def test_topic_field_profile(spark, folder, records):
    got = rows(jobs.topic_field_profile(spark, folder))
    want = profile_of(records.values())
    assert set(got) == want and len(got) == len(want)


def test_fields_of_odd_documents(spark):
    # Documents made up for this test.
    texts = ['{"a": [1, null, {"b c": true}, {"b c": "x"}, [2.5]], "crawler_target": {"specific_resource_type": " Twitter"}}',
             '[]', '"text"', 'null', '{"crawler_target": {"specific_resource_type": 5}}', "7" * 30, None, "", "{} {}",
             '{"a": {"": []}}', '{"a": 1, "a": 2}', "[" * 200 + "]" * 200]
    made = [dict(kafka_partition=0, kafka_offset=i, arrival_ts=START + datetime.timedelta(hours=i), value=t) for i, t in enumerate(texts)]
    schema = "kafka_partition int, kafka_offset long, arrival_ts timestamp, value string"
    df = spark.createDataFrame([tuple(r.values()) for r in made + made[:3]], schema)
    assert set(rows(field_profile(df))) == profile_of(made)
