"""Generated inputs: the decoder agrees with Python's own parsing, and rollups compose."""

import calendar
import datetime
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import model
from postwave.operators.normalize import classify_posts
from postwave.operators.rollup import exact_rollup
from postwave.operators.store import merge_rollup
from postwave.functions.time import floor_to_bucket

UTC = datetime.timezone.utc

digits = st.text(alphabet="0123456789", min_size=0, max_size=5)
spaces = st.sampled_from(["", " ", "  ", "\t", " ", "　", "\n"])
months = st.sampled_from(list(calendar.month_abbr)[1:] + ["apr", "Foo", "MAR", ""])


@st.composite
def twitter_time(draw):
    parts = [draw(st.sampled_from(["Tue", "Wed", "x"])), draw(months), draw(digits),
             f"{draw(digits)}:{draw(digits)}:{draw(digits)}", draw(st.sampled_from(["+0000", "-0500", "Z", "+07:00"])),
             draw(st.sampled_from(["2023", "2024", "0000", "99999", draw(digits)]))]
    parts = parts[: draw(st.integers(4, 7))]
    return draw(spaces) + draw(st.sampled_from([" ", "  ", "\t"])).join(parts) + draw(spaces)


@st.composite
def iso_time(draw):
    date = f"{draw(st.sampled_from(['2023', '2024', '0001', draw(digits)]))}-{draw(digits)}-{draw(digits)}"
    clock = f"{draw(digits)}:{draw(digits)}:{draw(digits)}"
    tail = draw(st.sampled_from(["Z", "+0000", "+0700", "+07:00", ".000Z", "", "ZZ"]))
    sep = draw(st.sampled_from(["T", " ", "TT", "t"]))
    return date + sep + clock + tail


instagram_time = st.one_of(
    st.integers(-70_000_000_000, 300_000_000_000),
    st.floats(-1e12, 1e13, allow_nan=False, allow_infinity=False),
    st.integers(0, 3_000_000_000).map(str),
    st.sampled_from(["", "soon", " 1680628142 ", "+1680628142", "1_680_628_142", "1680628142.5", "1e9", True]),
)

author = st.one_of(st.none(), st.text(max_size=4), st.integers(-5, 10**20), st.just("absent"))


@st.composite
def message(draw):
    platform = draw(st.sampled_from(["twitter", "facebook", "youtube", "instagram", "Twitter", None]))
    a = draw(author)
    d = {} if platform is None else {"crawler_target": {"specific_resource_type": platform}}
    if platform in ("twitter", "Twitter"):
        d["created_at"] = draw(twitter_time())
        if a != "absent":
            d["user_id"] = a
    elif platform == "facebook":
        d["created_time"] = draw(iso_time())
        if a != "absent":
            d["from"] = {"id": a}
    elif platform == "youtube":
        d["snippet"] = {"publishedAt": draw(iso_time())}
        if a != "absent":
            d["snippet"]["channelId"] = a
    elif platform == "instagram":
        d["created_time"] = draw(instagram_time)
        if a != "absent":
            d["user"] = {"id": a}
    return json.dumps(d, ensure_ascii=draw(st.booleans()))


def _as_utc(v):
    return v.replace(tzinfo=UTC) if isinstance(v, datetime.datetime) else v


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(message(), min_size=1, max_size=40))
def test_decoder_agrees_with_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, value string")
    got = {r.id: (r.reason, r.social_media, _as_utc(r.event_time), _as_utc(r.timestamp), r.user_id)
           for r in classify_posts(df).collect()}
    for i, v in enumerate(values):
        want = model.classify(v)
        g = got[i]
        assert (g if g[0] is None else g[:1]) == (want if want[0] is None else want[:1]), v


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.sampled_from(["twitter", "youtube"]), st.integers(0, 3), st.sampled_from(["a", "b", None]),
                          st.integers(0, 2)), min_size=1, max_size=30))
def test_rollups_compose(spark, rows):
    base = datetime.datetime(2024, 1, 1, tzinfo=UTC)
    data = [(p, base + datetime.timedelta(minutes=5 * b), u, batch) for p, b, u, batch in rows]
    posts = spark.createDataFrame(data, "social_media string, timestamp timestamp, user_id string, batch long")
    exact = {(r.social_media, r.timestamp): (r["count"], r.unique_count) for r in exact_rollup(posts).collect()}
    empty = spark.createDataFrame([], "social_media string, timestamp timestamp, count long, unique_count long, "
                                      "created_at timestamp, updated_at timestamp")
    stamp = datetime.datetime(2024, 2, 1, tzinfo=UTC)
    deltas = [exact_rollup(posts.where(F.col("batch") == b)).withColumn("written_at", F.lit(stamp))
              for b in range(3)]
    forward = merge_rollup(merge_rollup(empty, deltas[0].unionByName(deltas[1])), deltas[2])
    backward = merge_rollup(empty, deltas[2].unionByName(deltas[1]).unionByName(deltas[0]))
    cols = ["social_media", "timestamp", "count", "unique_count"]
    f = sorted(tuple(r) for r in forward.select(*cols).collect())
    b = sorted(tuple(r) for r in backward.select(*cols).collect())
    assert f == b
    for r in forward.collect():
        c, e = exact[(r.social_media, r.timestamp)]
        assert r["count"] == c and e <= r.unique_count <= c
    bucketed = posts.select(floor_to_bucket(F.col("timestamp")).alias("t"), "timestamp")
    assert bucketed.where(F.col("t") != F.col("timestamp")).count() == 0
