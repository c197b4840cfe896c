"""Arrival gaps, answer freshness, retention and repair against plain Python over the same posts."""

import collections
import datetime
import os
import random

import pytest

import model
from postwave.operators.authors import machine_like_authors
from postwave.operators.query import parse_requests
from postwave.operators.store import repair
from postwave.plans import posts as jobs
from postwave.plans import store
from postwave.sources.tables import read_table

UTC = datetime.timezone.utc
EPOCH = datetime.datetime(1970, 1, 1, tzinfo=UTC)


def utc(v):
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=UTC) if v.tzinfo is None else v.astimezone(UTC)
    return v


def rows(df):
    return [tuple(map(utc, r)) for r in df.collect()]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def posts(folder):
    records = model.topic_records(os.path.join(folder, "post_messages.parquet"))
    return [p | {"arrival_ts": utc(records[p["key"]]["arrival_ts"])} for p in model.normalized(records)]


def test_silent_periods(spark, folder, posts):
    seen = collections.defaultdict(set)
    for p in posts:
        seen[p["social_media"]].add((p["arrival_ts"] - EPOCH) // datetime.timedelta(seconds=300))
    want = set()
    for platform, own in seen.items():
        order = sorted(own)
        for a, b in zip(order, order[1:]):
            if b > a + 1:
                quiet = sum(all(i not in s for s in seen.values()) for i in range(a + 1, b))
                want.add((platform, *(EPOCH + datetime.timedelta(seconds=300 * i) for i in (a + 1, b)), b - a - 1, quiet))
    got = rows(jobs.silent_periods(spark, folder))
    assert set(got) == want and len(got) == len(want)


def test_range_request_latency(spark, folder, posts):
    requests = read_table(spark, folder, "range_requests")
    valid = {r.request_id: r for r in parse_requests(requests).where("error IS NULL").collect()}
    want = {}
    for r in requests.collect():
        newest = None
        if v := valid.get(r.request_id):
            newest = max((p["event_time"] for p in posts if p["social_media"] == v.platform
                          and utc(v.start_ts) <= p["timestamp"] <= utc(v.end_ts)
                          and p["arrival_ts"] <= utc(r.received_at)), default=None)
        want[r.request_id] = (newest, newest and (utc(r.received_at) - newest).total_seconds())
    got = {i: (newest, delay) for i, newest, delay in rows(jobs.range_request_latency(spark, folder))}
    assert got == want
    assert any(newest for newest, _ in want.values())


def test_author_retention(spark, folder, posts):
    weeks = collections.defaultdict(set)
    for p in posts:
        day = p["event_time"].date()
        weeks[p["social_media"], p["user_id"]].add(day - datetime.timedelta(days=day.weekday()))
    active = collections.Counter((k[0], min(w), (x - min(w)).days // 7) for k, w in weeks.items() for x in w)
    want = {(*k, active[k[0], k[1], 0], n, n / active[k[0], k[1], 0]) for k, n in active.items()}
    got = rows(jobs.author_retention(spark, folder))
    assert set(got) == want and len(got) == len(want)
    totals = {r.social_media: r.authors for r in jobs.platform_totals(spark, folder).collect()}
    sizes = collections.Counter()
    for r in got:
        sizes[r[0]] += r[3] if r[2] == 0 else 0
    assert sizes == totals


def test_repair_puts_figures_right_and_then_changes_nothing(spark, folder):
    repaired = store.repair_rollup_store(spark, folder)
    true = {(r.social_media, r.timestamp): [0, 0] for r in repaired.collect()}
    for r in jobs.batch_deltas(spark, folder).collect():
        figures = true[r.social_media, r.timestamp]
        figures[0] += r["count"]
        figures[1] += r.unique_count
    stored = {(r.social_media, r.timestamp): r for r in read_table(spark, folder, "rollup_snapshot").distinct().collect()}
    actions = collections.Counter()
    for r in repaired.collect():
        key, now = (r.social_media, r.timestamp), [r["count"], r.unique_count]
        old = stored.get(key)
        before = old and [old["count"], old.unique_count]
        action = "added" if old is None else "corrected" if true[key] != [0, 0] and before != true[key] else "kept"
        assert (r.action, now) == (action, before if action == "kept" else true[key])
        assert action == "added" or r.created_at == old.created_at
        assert (action == "kept") == (old is not None and r.updated_at == old.updated_at)
        actions[action] += 1
    assert actions["added"] and actions["corrected"] and stored.keys() <= true.keys()
    again = repair(repaired, spark.createDataFrame([(*k, *v) for k, v in true.items() if v != [0, 0]],
                                                   "social_media string, timestamp timestamp, count long, unique_count long"))
    assert {r.action for r in again.select("action").distinct().collect()} == {"kept"}
    assert again.drop("action").exceptAll(repaired.drop("action")).isEmpty()


def test_machine_like_authors_are_told_from_busy_people(spark):
    # Authors made up for this test.
    pick, start, made = random.Random(2), 1_772_323_200, []
    for day in range(10):
        at = start + 86400 * day
        made += [("clockwork", at + 600 * i + pick.randrange(3)) for i in range(144)]
        made += [("sleepless", at + pick.randrange(86400)) for _ in range(250)]
        made += [("busy person", at + 28800 + int(50000 * pick.betavariate(2, 2))) for _ in range(150)]
        made += [("daily column", at + 30000 + pick.randrange(3600)) for _ in range(4)]
        made += [(None, at + 600 * i) for i in range(144)]
    made += [("newcomer", start + 600 * i) for i in range(12)]
    posts = spark.createDataFrame([("twitter", user, datetime.datetime.fromtimestamp(t, UTC)) for user, t in made],
                                  "social_media string, user_id string, event_time timestamp")
    found = {r.user_id: r.score for r in machine_like_authors(posts).collect()}
    assert found.keys() == {"clockwork", "sleepless"}
