"""Stored-rollup jobs: DuckDB statements, request validation and idempotent compaction."""

import datetime
import os
import re

import duckdb
import pytest

import model
from postwave.operators import query, store as ops
from postwave.plans import store as jobs

UTC = datetime.timezone.utc
TABLES = ["rollup_snapshot", "rollup_deltas", "range_requests"]


def norm(v):
    if isinstance(v, datetime.datetime):
        return v.astimezone(UTC).replace(tzinfo=None) if v.tzinfo else v
    return v


def spark_rows(df, cols):
    return sorted((tuple(norm(r[c]) for c in cols) for r in df.collect()), key=repr)


def sql_rows(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, sorted((tuple(norm(v) for v in r) for r in rel.fetchall()), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.mark.parametrize("job,sql", [
    (jobs.compact_rollup_store, jobs.COMPACTED_ROLLUP_SQL),
    (jobs.delta_batch_audit, jobs.DELTA_AUDIT_SQL),
    (jobs.validate_rollup_store, jobs.ROLLUP_BREACHES_SQL),
    (jobs.query_range, jobs.RANGE_ROWS_SQL),
    (jobs.export_series, jobs.SERIES_SQL),
])
def test_store_jobs_match_sql(spark, folder, job, sql):
    cols, want = sql_rows(folder, sql)
    assert spark_rows(job(spark, folder), cols) == want


def test_compaction_is_idempotent(spark, folder):
    snapshot = spark.read.parquet(f"{folder}/rollup_snapshot.parquet")
    deltas = spark.read.parquet(f"{folder}/rollup_deltas.parquet")
    once = ops.compact(snapshot, deltas).cache()
    twice = ops.compact(once, deltas, folded=ops.folded_batches(deltas))
    cols = ops.ROLLUP_COLUMNS
    assert spark_rows(twice.select(*cols), cols) == spark_rows(once.select(*cols), cols)


@pytest.mark.parametrize("args,err", [
    ((None, None, "twitter"), "Missing field <start>"),
    (("2023-04-04 17:05", None, "twitter"), "Missing field <end>"),
    (("2023-04-04 17:05:00", "2023-04-04 17:10", "other"), "Incorrect datetime format"),
    (("2023-04-04 17:05", "2023-04-04 17:10", "Twitter"), "Invalid social_media value"),
    (("2023-13-45 99:99", "2023-04-04 17:10", "twitter"), "Incorrect datetime format"),
])
def test_range_argument_checks(spark, args, err):
    start, end, platform = args
    with pytest.raises(ValueError, match=re.escape(err)):
        query.check_range_args(platform, start, end)


def test_range_query_on_a_small_rollup(spark):
    rows = [("twitter", datetime.datetime(2023, 4, 4, 17, 5, tzinfo=UTC), 4, 3),
            ("twitter", datetime.datetime(2023, 4, 4, 17, 10, tzinfo=UTC), 1, 1),
            ("youtube", datetime.datetime(2023, 4, 4, 17, 5, tzinfo=UTC), 4, 3)]
    rollup = spark.createDataFrame(rows, "social_media string, timestamp timestamp, count long, unique_count long")
    cases = [("twitter", "2023-04-04 17:05", "2023-04-04 17:10", 2),
             ("twitter", "2023-04-04 17:06", "2023-04-04 17:10", 1),
             ("youtube", "2023-04-04 17:05", "2023-04-04 17:05", 1),
             ("twitter", "2023-04-04 17:10", "2023-04-04 17:05", 0)]
    for platform, start, end, n in cases:
        assert query.query_range(rollup, platform, start, end).count() == n
    series = {r.social_media: r.series for r in query.export_series(rollup).collect()}
    assert series["twitter"] == '[["2023-04-04 17:05:00", 4, 3], ["2023-04-04 17:10:00", 1, 1]]'


def python_answer(body, stored):
    try:
        d = model.strict_json(body.strip(" \t\r\n"))
    except Exception:
        return "Invalid request body", []
    if not isinstance(d, dict):
        return "Invalid request body", []
    for k in ("start", "end", "social_media"):
        if k not in d:
            return f"Missing field <{k}>", []
    bounds = []
    for k in ("start", "end"):
        v = d[k]
        if not isinstance(v, str) or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}", v):
            return "Incorrect datetime format", []
        try:
            bounds.append(datetime.datetime.strptime(v, "%Y-%m-%d %H:%M"))
        except ValueError:
            return "Incorrect datetime format", []
    if d["social_media"] not in ("twitter", "facebook", "youtube", "instagram"):
        return "Invalid social_media value", []
    lo, hi = bounds
    return None, sorted((t, c, u) for p, t, c, u in stored if p == d["social_media"] and lo <= t <= hi)


def test_answers_match_python(spark, folder):
    stored = {tuple(norm(v) for v in (r["social_media"], r["timestamp"], r["count"], r["unique_count"]))
              for r in model.read_rows(f"{folder}/rollup_snapshot.parquet",
                                       ["social_media", "timestamp", "count", "unique_count"])}
    requests = model.read_rows(f"{folder}/range_requests.parquet", ["request_id", "body"])
    want = {r["request_id"]: python_answer(r["body"], stored) for r in requests}
    got = {}
    for r in jobs.answer_range_requests(spark, folder).collect():
        err, found = got.setdefault(r.request_id, (r.error, []))
        if r.timestamp is not None:
            found.append((norm(r.timestamp), r["count"], r.unique_count))
    assert {k: (e, sorted(v)) for k, (e, v) in got.items()} == want
    docs = {r.request_id: (r.status, r.document) for r in jobs.export_request_answers(spark, folder).collect()}
    for rid, (err, found) in want.items():
        if err:
            assert docs[rid] == (400, err)
        else:
            triples = ", ".join(f'["{t:%Y-%m-%d %H:%M:%S}", {c}, {u}]' for t, c, u in found)
            assert docs[rid] == (200, f"[{triples}]")


def test_reconcile_statuses(spark, folder):
    out = jobs.reconcile_rollup(spark, folder)
    for r in out.collect():
        if r.status == "only_stored":
            assert r.rebuilt_count is None and r.stored_count is not None
        elif r.status == "only_rebuilt":
            assert r.stored_count is None
        elif r.status == "match":
            assert r.stored_count == r.rebuilt_count
        else:
            assert r.status == "count_differs" and r.stored_count != r.rebuilt_count


def test_wide_request_ranges_expand_only_over_stored_days(spark):
    stored = spark.createDataFrame(
        [("twitter", datetime.datetime(2023, 4, 4, 17, 5, tzinfo=UTC), 4, 3),
         ("twitter", datetime.datetime(2023, 4, 5, 0, 0, tzinfo=UTC), 1, 1)],
        "social_media string, timestamp timestamp, count long, unique_count long")
    # Made-up request bodies: the widest valid range, a range after all data, an inverted range.
    bodies = [(1, '{"start": "0001-01-01 00:00", "end": "9999-12-31 23:59", "social_media": "twitter"}'),
              (2, '{"start": "2030-01-01 00:00", "end": "2030-01-02 00:00", "social_media": "twitter"}'),
              (3, '{"start": "2023-04-05 00:00", "end": "2023-04-04 00:00", "social_media": "twitter"}')]
    requests = spark.createDataFrame(bodies, "request_id long, body string")
    got = sorted((r.request_id, r["count"]) for r in query.answer_requests(requests, stored).collect())
    assert got == [(1, 1), (1, 4), (2, None), (3, None)]
