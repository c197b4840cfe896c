"""Post jobs against a row-at-a-time Python statement of the same rules."""

import collections
import datetime
import os

import pytest
from pyspark.sql import functions as F

import model
from postwave.operators.patterns import anomalous_buckets, forecast_next_day
from postwave.plans import posts as jobs

UTC = datetime.timezone.utc


def as_utc(v):
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=UTC) if v.tzinfo is None else v.astimezone(UTC)
    return v


def rows(df, cols):
    return [tuple(as_utc(r[c]) for c in cols) for r in df.select(*cols).collect()]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    if request.param == "odd":
        return os.path.join(data_dir, "odd")
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def expected(folder):
    records = model.topic_records(os.path.join(folder, "post_messages.parquet"))
    return records, model.normalized(records)


def test_normalize_matches_model(spark, folder, expected):
    _, posts = expected
    got = rows(jobs.normalize_posts(spark, folder),
               ["kafka_partition", "kafka_offset", "social_media", "event_time", "timestamp", "user_id"])
    want = [(*p["key"], p["social_media"], p["event_time"], p["timestamp"], p["user_id"]) for p in posts]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_accepted_plus_rejected_is_every_record(spark, folder, expected):
    records, posts = expected
    rejects = jobs.reject_posts(spark, folder)
    got = dict(((r.kafka_partition, r.kafka_offset), r.reason) for r in rejects.collect())
    want = {k: model.classify(r["value"])[0] for k, r in records.items()}
    want = {k: v for k, v in want.items() if v is not None}
    assert got == want
    assert len(got) + len(posts) == len(records)


def test_rebuild_and_posts_per_author(spark, folder, expected):
    _, posts = expected
    want = model.exact_rollup(posts, lambda p: (p["social_media"], p["timestamp"]))
    got = {(a, b): (c, u) for a, b, c, u in rows(jobs.rebuild_rollup_batch(spark, folder),
                                                  ["social_media", "timestamp", "count", "unique_count"])}
    assert got == want
    per_author = collections.Counter((p["social_media"], p["timestamp"], p["user_id"]) for p in posts)
    got = {(a, b, c): n for a, b, c, n in rows(jobs.posts_per_author(spark, folder),
                                                ["social_media", "timestamp", "user_id", "posts"])}
    assert got == dict(per_author)


def test_hourly_daily_and_totals(spark, folder, expected):
    _, posts = expected
    hourly = model.exact_rollup(posts, lambda p: (p["social_media"], model.floor_seconds(p["event_time"], 3600)))
    got = {(a, b): (c, u) for a, b, c, u in rows(jobs.rollup_hourly_exact(spark, folder),
                                                  ["social_media", "hour_start", "count", "unique_count"])}
    assert got == hourly
    daily = model.exact_rollup(posts, lambda p: (p["social_media"], p["event_time"].date()))
    buckets = collections.defaultdict(set)
    for p in posts:
        buckets[(p["social_media"], p["event_time"].date())].add(p["timestamp"])
    got = {(a, b): (c, u, n) for a, b, c, u, n in rows(
        jobs.platform_daily_activity(spark, folder), ["social_media", "day", "posts", "authors", "active_buckets"])}
    assert got == {k: (c, u, len(buckets[k])) for k, (c, u) in daily.items()}
    totals = model.exact_rollup(posts, lambda p: p["social_media"])
    got = {r[0]: r[1:] for r in rows(jobs.platform_totals(spark, folder),
                                     ["social_media", "posts", "authors", "first_event", "last_event"])}
    for platform, (c, u) in totals.items():
        times = [p["event_time"] for p in posts if p["social_media"] == platform]
        assert got[platform] == (c, u, min(times), max(times))
    assert len(got) == len(totals)


def test_arrival_windows_and_inflation(spark, folder, expected):
    _, posts = expected
    per_window = model.exact_rollup(posts, lambda p: (model.window2(p["arrival_ts"]), p["social_media"], p["timestamp"]))
    got = {(w, a, b): (c, u) for w, a, b, c, u in rows(
        jobs.batch_deltas(spark, folder), ["window_start", "social_media", "timestamp", "count", "unique_count"])}
    assert got == per_window
    exact = model.exact_rollup(posts, lambda p: (p["social_media"], p["timestamp"]))
    additive = collections.Counter()
    for (w, a, b), (c, u) in per_window.items():
        additive[(a, b)] += u
    got = {(a, b): (c, e, ad, i) for a, b, c, e, ad, i in rows(
        jobs.distinct_inflation_report(spark, folder),
        ["social_media", "timestamp", "count", "exact_unique", "additive_unique", "inflation"])}
    for k, (c, e) in exact.items():
        assert got[k][:3] == (c, e, additive[k])
        assert e <= additive[k] <= c
        assert got[k][3] == pytest.approx(additive[k] / e)
    assert len(got) == len(exact)


def test_sliding_windows(spark, folder, expected):
    _, posts = expected
    want = {}
    for p in posts:
        base = model.window2(p["arrival_ts"])
        for k in range(5):
            w = base - datetime.timedelta(seconds=2 * k)
            want.setdefault((w, p["social_media"], p["timestamp"]), []).append(p["user_id"])
    want = {k: (len(v), len(set(v))) for k, v in want.items()}
    got = {(w, a, b): (c, u) for w, a, b, c, u in rows(
        jobs.sliding_batch_deltas(spark, folder), ["window_start", "social_media", "timestamp", "count", "unique_count"])}
    assert got == want


def test_without_redeliveries(spark, folder, expected):
    _, posts = expected
    by_value = {}
    for p in posts:
        by_value[p["value"]] = p
    want = model.exact_rollup(list(by_value.values()), lambda p: (p["social_media"], p["timestamp"]))
    got = {(a, b): (c, u) for a, b, c, u in rows(jobs.rollup_without_redeliveries(spark, folder),
                                                  ["social_media", "timestamp", "count", "unique_count"])}
    assert got == want


def test_redelivery_report(spark, folder):
    raw = [r for r in model.read_rows(os.path.join(folder, "post_messages.parquet"),
                                      ["topic", "kafka_partition", "kafka_offset", "arrival_ts", "value"])
           if r["topic"] == "social-posts"]
    for r in raw:
        r["arrival_ts"] = model.utc(r["arrival_ts"])
    records = {(r["kafka_partition"], r["kafka_offset"]): r for r in raw}
    first = {}
    for key, r in sorted(records.items(), key=lambda kv: (kv[1]["arrival_ts"], kv[0])):
        if r["value"] is not None:
            first.setdefault(r["value"], key)
    want = collections.defaultdict(lambda: [0, 0, 0])
    for r in raw:
        want[r["arrival_ts"].date()][0] += 1
    for key, r in records.items():
        d = r["arrival_ts"].date()
        want[d][1] += 1
        if r["value"] is not None and first[r["value"]] != key:
            want[d][2] += 1
    want = {d: (a, b, a - b, c) for d, (a, b, c) in want.items()}
    got = {r[0]: r[1:] for r in rows(jobs.redelivery_report(spark, folder), ["day", "rows", "records", "copies", "resent"])}
    assert got == want


def test_redelivery_report_matches_sql(spark, folder):
    cols, want = model.sql_rows(folder, jobs.REDELIVERY_SQL, ["post_messages"])
    got = sorted(rows(jobs.redelivery_report(spark, folder), cols), key=repr)
    assert got == want


def test_lateness_report_and_rejects_daily(spark, folder, expected):
    records, posts = expected
    bands = collections.defaultdict(list)
    for p in posts:
        late = model.micros(p["arrival_ts"]) - model.micros(p["event_time"])
        band = ("early" if late < 0 else "under_1m" if late < 60e6 else "under_1h" if late < 3600e6
                else "under_1d" if late < 86400e6 else "day_plus")
        bands[(p["social_media"], band)].append(late)
    want = {k: (len(v), int(max(v) / 1e6)) for k, v in bands.items()}
    got = {(a, b): (c, m) for a, b, c, m in rows(jobs.late_posts_report(spark, folder),
                                                  ["social_media", "band", "posts", "max_seconds"])}
    assert got == want
    daily = collections.Counter()
    for r in records.values():
        reason = model.classify(r["value"])[0]
        if reason:
            daily[(r["arrival_ts"].date(), reason)] += 1
    got = {(d, r): n for d, r, n in rows(jobs.rejects_by_reason_daily(spark, folder), ["day", "reason", "records"])}
    assert got == dict(daily)


def test_top_new_and_author_summary(spark, folder, expected):
    _, posts = expected
    counts = collections.Counter((p["social_media"], p["event_time"].date(), p["user_id"])
                                 for p in posts if p["user_id"] is not None)
    by_day = collections.defaultdict(list)
    for (a, d, u), n in counts.items():
        by_day[(a, d)].append((-n, u.encode("utf-8"), u, n))
    want = set()
    for (a, d), items in by_day.items():
        for rank, (_, _, u, n) in enumerate(sorted(items)[:10], start=1):
            want.add((a, d, rank, u, n))
    got = set(rows(jobs.top_authors_daily(spark, folder), ["social_media", "day", "rank", "user_id", "posts"]))
    assert got == want

    first = {}
    for p in sorted(posts, key=lambda p: p["event_time"]):
        first.setdefault((p["social_media"], p["user_id"]), p["timestamp"])
    authors = collections.defaultdict(set)
    for p in posts:
        authors[(p["social_media"], p["timestamp"])].add(p["user_id"])
    want = {}
    for (a, b), us in authors.items():
        new = sum(1 for u in us if first[(a, u)] == b)
        want[(a, b)] = (len(us), new, len(us) - new)
    got = {(a, b): (n, w, r) for a, b, n, w, r in rows(
        jobs.new_authors_per_bucket(spark, folder), ["social_media", "timestamp", "authors", "new_authors", "returning"])}
    assert got == want

    summary = collections.defaultdict(list)
    for p in posts:
        summary[(p["social_media"], p["user_id"])].append(p)
    want = {k: (len(v), min(p["event_time"] for p in v), max(p["event_time"] for p in v),
                len({p["timestamp"] for p in v})) for k, v in summary.items()}
    got = {(a, u): rest for a, u, *rest in rows(
        jobs.author_summary(spark, folder), ["social_media", "user_id", "posts", "first_event", "last_event", "buckets"])}
    assert {k: tuple(v) for k, v in got.items()} == want


def test_apply_offset(spark, folder, expected):
    records, _ = expected
    posts = model.normalized(records, apply_offset=True)
    want = model.exact_rollup(posts, lambda p: (p["social_media"], p["timestamp"]))
    got = {(a, b): (c, u) for a, b, c, u in rows(jobs.rollup_apply_offset(spark, folder),
                                                  ["social_media", "timestamp", "count", "unique_count"])}
    assert got == want


def test_approximations_within_bounds(spark, folder, expected):
    _, posts = expected
    exact = model.exact_rollup(posts, lambda p: (p["social_media"], p["timestamp"]))
    got = {(a, b): (c, e) for a, b, c, e in rows(jobs.approx_distinct_authors(spark, folder),
                                                  ["social_media", "timestamp", "count", "approx_authors"])}
    assert set(got) == set(exact)
    misses = 0
    for k, (c, u) in exact.items():
        gc, ga = got[k]
        assert gc == c and ga <= c
        assert abs(ga - u) <= max(2, 0.10 * u)
        misses += abs(ga - u) > max(1, 0.05 * u)
    assert misses <= 0.01 * len(exact)

    late = collections.defaultdict(list)
    for p in posts:
        late[p["social_media"]].append((model.micros(p["arrival_ts"]) - model.micros(p["event_time"])) / 1e6)
    for r in jobs.approx_lateness_quantiles(spark, folder).collect():
        values = sorted(late[r.social_media])
        n = len(values)
        assert r.posts == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert any(abs(v - x) < 1e-6 for x in values)
            lo = sum(1 for x in values if x < v - 1e-6)
            hi = sum(1 for x in values if x <= v + 1e-6)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1

    counts = collections.Counter((p["social_media"], p["user_id"]) for p in posts if p["user_id"] is not None)
    totals = collections.Counter()
    for (a, _), n in counts.items():
        totals[a] += n
    got = {(a, u): (n, s) for a, u, n, s in rows(jobs.approx_top_authors(spark, folder),
                                                  ["social_media", "user_id", "approx_posts", "share"])}
    for (a, u), n in counts.items():
        if n >= 0.01 * totals[a]:
            assert (a, u) in got
    for (a, u), (n, s) in got.items():
        assert counts[(a, u)] >= 0.005 * totals[a]
        assert abs(n - counts[(a, u)]) <= 0.005 * totals[a]
        assert abs(s - counts[(a, u)] / totals[a]) <= 0.005


def made_up_rollup(spark, days):
    """Twitter posts of one slot, and twice as many of another, on each of the given (day, posts, authors)."""
    start = datetime.datetime(2026, 1, 5, tzinfo=UTC)                     # a Monday
    rows = [("twitter", start + datetime.timedelta(days=day, minutes=5 * slot), posts * slot, authors * slot)
            for day, posts, authors in days for slot in (1, 2)]
    return spark.createDataFrame(rows, "social_media string, timestamp timestamp, count long, unique_count long")


def test_forecast_weighs_the_whole_history_by_age(spark):
    days = [(day, 100 if day % 7 == 0 else 30, 20) for day in range(70)]          # the next day is a Monday
    got = {r.timestamp: r for r in forecast_next_day(made_up_rollup(spark, days), half_life_days=10).collect()}
    assert len(got) == 288
    weight = {day: 0.5 ** ((70 - day) / 10) for day, _, _ in days}
    mean = sum(weight[day] * posts for day, posts, _ in days) / sum(weight.values())
    first = got[min(got) + datetime.timedelta(minutes=5)]
    assert first.slot_mean == pytest.approx(mean)
    assert first.forecast_posts == pytest.approx(100)
    assert sum(r.forecast_posts for r in got.values()) == pytest.approx(300)


def test_bursts_stand_out_in_a_short_history(spark):
    days = [(day, 40 + day % 3, 20) for day in range(6)]
    assert anomalous_buckets(made_up_rollup(spark, days)).isEmpty()
    flagged = anomalous_buckets(made_up_rollup(spark, [*days, (6, 400, 200)])).collect()
    assert {(r["count"], r.reason) for r in flagged} == {(400, "post_burst"), (800, "post_burst")}
    bots = made_up_rollup(spark, days).union(made_up_rollup(spark, [(5, 41, 2)]).where("count = 41").selectExpr(
        "social_media", "timestamp + INTERVAL 1 HOUR", "count", "unique_count"))
    bots = bots.union(made_up_rollup(spark, [(5, 40, 20)]).selectExpr("social_media", "timestamp + INTERVAL 3 HOUR", "count", "unique_count"))
    assert [(r["count"], r.unique_count, r.reason) for r in anomalous_buckets(bots).collect()] == [(41, 2, "author_concentration")]
