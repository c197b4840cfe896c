"""Feed bridges: hand-made captures with known answers, and Python statements over the tables."""

import collections
import json
import os

import pytest

import model
from postwave.operators import feeds
from postwave.plans import feeds as jobs


def chunk_kept(value):
    text = value.strip(" \t\r\n")
    if not text:
        return False
    try:
        model.strict_json(text)
        return True
    except Exception:
        return False


# Made-up chunks: one JSON value, and the ways a capture goes wrong.
CHUNKS = [
    ('{"a":1}', True), ("123", True), ("null", True), ("[]", True), ('"x"', True),
    (' {"a":1}\r\n', True), ("", False), ("\n", False), ('{"a":', False),
    ('{"a":1}{"a":2}', False), ('{"a":1},', False), ('{"a":1}]', False),
    ('{"a":1},{"a":2}]', False), ("{'a':1}", False), ('{"a":NaN}', False),
    ('{"a":1,"a":2}', False), ('{"a":{"b":1,"b":2}}', False), ('{"a":Infinity}', False),
]


def test_chunk_rules(spark):
    df = spark.createDataFrame([(i, "f", v) for i, (v, _) in enumerate(CHUNKS)], "chunk_id long, feed_id string, value string")
    kept = {r.chunk_id for r in feeds.keep_valid_chunks(df).collect()}
    assert kept == {i for i, (_, k) in enumerate(CHUNKS) if k}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def feed_dir(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_chunk_jobs_match_python(spark, feed_dir):
    sf = feed_dir
    rows = model.read_rows(os.path.join(sf, "feed_chunks.parquet"), ["chunk_id", "feed_id", "received_at", "value"])
    want = {r["chunk_id"]: r["value"] for r in rows if chunk_kept(r["value"])}
    got = {r.chunk_id: r.value for r in jobs.publish_valid_chunks(spark, sf).collect()}
    assert got == want
    health = collections.defaultdict(lambda: [0, 0])
    for r in rows:
        t = model.utc(r["received_at"]).replace(minute=0, second=0, microsecond=0)
        health[(r["feed_id"], t)][0] += 1
        health[(r["feed_id"], t)][1] += chunk_kept(r["value"])
    got = {(r.feed_id, r.hour_start.replace(tzinfo=model.datetime.timezone.utc)): [r.chunks, r.kept]
           for r in jobs.chunk_feed_health(spark, sf).collect()}
    assert got == dict(health)
    posts = [p for p in (model.classify(v) for v in want.values()) if p[0] is None]
    expect = model.exact_rollup([dict(social_media=p[1], timestamp=p[3], user_id=p[4]) for p in posts],
                                lambda p: (p["social_media"], p["timestamp"]))
    got = {(r.social_media, r.timestamp.replace(tzinfo=model.datetime.timezone.utc)): (r["count"], r.unique_count)
           for r in jobs.chunk_feed_rollup(spark, sf).collect()}
    assert got == expect


# Made-up polls of one feed: replays, short polls, complete and broken arrays.
POLLS = {
    1: ["[", "{", '\t"n":1', "},", "{", '"n":2'],
    2: ["[", "", "{", '\t"n":1', "},", "{", '"n":3'],
    3: ["[", "{", '"n":1', "},", "{", '"n":4'],
    4: ["[", "{", '\t"n":1', "},", "{", '"n":2'],
    5: ["[", "{", '"n":5', "},{", '"n":6'],
    6: ["[", "{", '"n":5', "},{", '"n":6'],
    7: ['[{"n":7}]'],
    8: ['[{"n":'],
}
POLL_POSTS = {1: [1, 2], 2: [], 3: [1, 4], 4: [1, 2], 5: [5, 6], 6: [5, 6], 7: [7], 8: []}


def poll_frame(spark, polls, feed="feed-1"):
    rows = [(feed, pid, i, line) for pid, lines in polls.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "feed_id string, poll_id long, line_no long, line string")


def test_poll_rules(spark):
    status = feeds.poll_status(poll_frame(spark, POLLS))
    got = {r.poll_id: r.status for r in status.collect()}
    assert got == {1: "kept", 2: "replay", 3: "kept", 4: "kept", 5: "kept", 6: "kept", 7: "kept", 8: "unrepairable"}
    msgs = collections.defaultdict(list)
    for r in feeds.explode_polls(status).orderBy("poll_id", "position").collect():
        msgs[r.poll_id].append(json.loads(r.value)["n"])
    assert {k: msgs.get(k, []) for k in POLLS} == POLL_POSTS


def test_blocks_do_not_change_previous_poll(spark):
    lines = poll_frame(spark, POLLS)
    polls = feeds.assemble_polls(lines)
    a = {r.poll_id: r.prev_head for r in feeds.previous_heads(polls, block=1).collect()}
    b = {r.poll_id: r.prev_head for r in feeds.previous_heads(polls, block=3).collect()}
    c = {r.poll_id: r.prev_head for r in feeds.previous_heads(polls).collect()}
    assert a == b == c


def python_polls(rows):
    """The poll bridge in plain Python: {poll_id: (feed, lines, body, status, posts)}."""
    by_poll = collections.defaultdict(dict)
    feed_of = {}
    for r in rows:
        by_poll[r["poll_id"]][r["line_no"]] = r["line"]
        feed_of[r["poll_id"]] = r["feed_id"]
    out, prev = {}, {}
    for pid in sorted(by_poll):
        feed = feed_of[pid]
        lines = [by_poll[pid][k] for k in sorted(by_poll[pid]) if by_poll[pid][k] != ""]
        body = "".join(x.strip() for x in lines)
        head = (lines[:5] + [""] * 5)[:5]
        replay = len(lines) >= 6 and head == prev.get(feed, [""] * 5)
        prev[feed] = head
        arr = None
        if not replay:
            for cand in (body + "}]", body):
                try:
                    v = model.strict_json(cand)
                except Exception:
                    continue
                if isinstance(v, list):
                    arr = v
                    break
        status = "replay" if replay else ("unrepairable" if arr is None else "kept")
        out[pid] = (feed, len(lines), body, status, arr or [])
    return out


@pytest.fixture(scope="module")
def poll_expect(feed_dir):
    return python_polls(model.read_rows(os.path.join(feed_dir, "poll_lines.parquet"), ["feed_id", "poll_id", "line_no", "line"]))


def test_poll_jobs_match_python(spark, feed_dir, poll_expect):
    sf = feed_dir
    got = {r.poll_id: (r.feed_id, r.lines, r.body) for r in jobs.assemble_polls(spark, sf).collect()}
    assert got == {k: v[:3] for k, v in poll_expect.items()}
    got = {r.poll_id: (r.status, r.posts) for r in jobs.poll_replay_audit(spark, sf).collect()}
    assert got == {k: (v[3], len(v[4])) for k, v in poll_expect.items()}
    got = {(r.poll_id, r.position): json.loads(r.value) for r in jobs.publish_polled_posts(spark, sf).collect()}
    want = {(k, i): e for k, v in poll_expect.items() for i, e in enumerate(v[4])}
    assert got == want


def test_poll_rollup_matches_python(spark, feed_dir, poll_expect):
    sf = feed_dir
    posts = []
    for k, v in poll_expect.items():
        for e in v[4]:
            p = model.classify(json.dumps(e))
            if p[0] is None:
                posts.append(dict(social_media=p[1], timestamp=p[3], user_id=p[4]))
    want = model.exact_rollup(posts, lambda p: (p["social_media"], p["timestamp"]))
    got = {(r.social_media, r.timestamp.replace(tzinfo=model.datetime.timezone.utc)): (r["count"], r.unique_count)
           for r in jobs.poll_feed_rollup(spark, sf).collect()}
    assert got == want


def test_incremental_runs_equal_one_run(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    one = {(r.poll_id, r.position): r.value for r in jobs.publish_polled_posts(spark, folder).collect()}
    runs = {(r.poll_id, r.position): r.value for r in jobs.incremental_replay_suppression(spark, folder).collect()}
    assert runs == one


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_poll_bodies_match_sql(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    cols, want = model.sql_rows(folder, jobs.POLL_BODIES_SQL, ["poll_lines"])
    got = sorted((tuple(r[c] for c in cols) for r in jobs.assemble_polls(spark, folder).collect()), key=repr)
    assert got == want


# A made-up poll of feed "a": a pretty-printed array cut off inside its second post.
POLL = ["[", "  {", '    "id": 1,', '    "text": "x",', '    "user": "u"', "  },", "  {", '    "id": 2']


def test_incremental_run_uses_and_carries_heads(spark):
    lines = spark.createDataFrame(
        [("a", 7, i, line) for i, line in enumerate(POLL)],
        "feed_id string, poll_id long, line_no long, line string",
    )
    assembled = feeds.assemble_polls(lines)
    schema = "feed_id string, head array<string>"
    fresh = feeds.incremental_poll_run(assembled, spark.createDataFrame([("b", ["x"] * 5)], schema)).collect()
    assert sorted(r.position for r in fresh if r.kind == "post") == [0, 1]
    heads = {r.feed_id: list(r.head) for r in fresh if r.kind == "head"}
    assert heads == {"a": POLL[:5], "b": ["x"] * 5}
    replayed = feeds.incremental_poll_run(assembled, spark.createDataFrame([("a", POLL[:5])], schema)).collect()
    assert [r.kind for r in replayed] == ["head"]
