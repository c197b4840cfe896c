"""Row-at-a-time Python statement of the post rules, used only to check the Spark jobs.

It uses Python's own ``json.loads`` and one pattern per time form, plus
the quarantine rules: strict JSON (no NaN, no repeated
keys), the first failing reason, and numeric author ids as text.
"""

import calendar
import datetime
import json
import os
import re

PLATFORMS = ("twitter", "facebook", "youtube", "instagram")

# The whole text of each platform's time; named groups are the parts that count.
_DATE, _CLOCK = "(?P<year>[0-9]{4})-(?P<month>[0-9]{2})-(?P<day>[0-9]{2})", "(?P<h>[0-9]{2}):(?P<m>[0-9]{2}):(?P<s>[0-9]{2})"
TIME_FORMS = {
    "twitter": rf"\s*\S+\s+(?P<name>\S+)\s+(?P<day>[0-9]{{1,2}})\s+{_CLOCK}\s+(?P<offset>\S+)\s+(?P<year>[0-9]{{4}})(\s.*)?",
    "facebook": f"{_DATE}T{_CLOCK}(?P<offset>.{{5}})",
    "youtube": f"{_DATE}T{_CLOCK}.",
}


class _Bad(Exception):
    pass


def _pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(set(keys)) != len(keys):
        raise _Bad("repeated key")
    return dict(pairs)


def _const(name):
    raise _Bad(name)


def strict_json(text):
    """Parse one strict JSON value or raise."""
    if text is None:
        raise _Bad("null")
    return json.loads(text, object_pairs_hook=_pairs, parse_constant=_const)


def event_time(platform, d, apply_offset=False):
    """The post's UTC event time, or raise."""
    if platform != "instagram":
        stated = {"twitter": lambda: d["created_at"], "facebook": lambda: d["created_time"],
                  "youtube": lambda: d["snippet"]["publishedAt"]}[platform]()
        part = re.fullmatch(TIME_FORMS[platform], stated, re.DOTALL).groupdict()
        month = list(calendar.month_abbr).index(part["name"]) if "name" in part else int(part["month"])
        when = datetime.datetime(int(part["year"]), month, *(int(part[k]) for k in ("day", "h", "m", "s")),
                                 tzinfo=datetime.timezone.utc)
        return when - _offset(part["offset"]) if apply_offset and "offset" in part else when
    raw = d["created_time"]
    if isinstance(raw, bool) or not isinstance(raw, (int, float, str)):
        raise _Bad("type")
    n = int(raw)
    if not -62135596800 <= n <= 253402300799:
        raise _Bad("range")
    return datetime.datetime(1970, 1, 1, tzinfo=datetime.timezone.utc) + datetime.timedelta(seconds=n)


def _offset(text):
    if len(text) != 5 or text[0] not in "+-" or not text[1:].isdigit() or not text.isascii():
        raise _Bad("offset")
    h, m = int(text[1:3]), int(text[3:5])
    if h > 23 or m > 59:
        raise _Bad("offset")
    sign = -1 if text[0] == "-" else 1
    return sign * datetime.timedelta(hours=h, minutes=m)


def _author_text(a):
    if a is None:
        return None
    if isinstance(a, str):
        return a
    if isinstance(a, bool):
        return "true" if a else "false"
    if isinstance(a, (int, float)):
        return str(a)
    return json.dumps(a, separators=(",", ":"))


def author(platform, d):
    """(present, text)."""
    try:
        if platform == "twitter":
            return True, _author_text(d["user_id"])
        if platform == "facebook":
            return True, _author_text(d["from"]["id"])
        if platform == "instagram":
            return True, _author_text(d["user"]["id"])
        s = d["snippet"]
        return True, _author_text(s["channelId"]) if "channelId" in s else "unknown"
    except (KeyError, TypeError):
        return False, None


def classify(value, apply_offset=False):
    """(reason, platform, event_time, bucket, author)."""
    try:
        d = strict_json(value)
    except Exception:
        return ("invalid_json", None, None, None, None)
    ct = d.get("crawler_target") if isinstance(d, dict) else None
    tag = ct.get("specific_resource_type") if isinstance(ct, dict) else None
    if not isinstance(tag, str) or tag not in PLATFORMS:
        return ("unknown_platform", None, None, None, None)
    try:
        t = event_time(tag, d, apply_offset)
    except Exception:
        return ("invalid_time", None, None, None, None)
    ok, a = author(tag, d)
    if not ok:
        return ("missing_author", None, None, None, None)
    s = int(t.timestamp())
    bucket = datetime.datetime.fromtimestamp(s - s % 300, datetime.timezone.utc)
    return (None, tag, t, bucket, a)


# ------------------------------------------------------------------ tables

def read_rows(path, columns):
    """Rows of a Parquet table as dicts (timestamps as aware UTC datetimes)."""
    import pyarrow.parquet as pq
    return pq.read_table(path, columns=columns).to_pylist()


def utc(ts):
    if ts is None:
        return None
    return ts if ts.tzinfo else ts.replace(tzinfo=datetime.timezone.utc)


def topic_records(path):
    """Distinct records of the post topic: {(partition, offset): row}."""
    out = {}
    for r in read_rows(path, ["topic", "kafka_partition", "kafka_offset", "arrival_ts", "value"]):
        if r["topic"] == "social-posts":
            r["arrival_ts"] = utc(r["arrival_ts"])
            out[(r["kafka_partition"], r["kafka_offset"])] = r
    return out


def normalized(records, apply_offset=False):
    """Accepted posts as dicts with platform, times, bucket, author and the record fields."""
    posts = []
    for key, r in records.items():
        reason, platform, t, bucket, author = classify(r["value"], apply_offset)
        if reason is None:
            posts.append(dict(key=key, arrival_ts=r["arrival_ts"], social_media=platform,
                              event_time=t, timestamp=bucket, user_id=author, value=r["value"]))
    return posts


EPOCH = datetime.datetime(1970, 1, 1, tzinfo=datetime.timezone.utc)


def micros(ts):
    return (ts - EPOCH) // datetime.timedelta(microseconds=1)


def floor_seconds(ts, width):
    us = micros(ts)
    return EPOCH + datetime.timedelta(microseconds=us - us % (width * 1_000_000))


def window2(ts):
    return floor_seconds(ts, 2)


def exact_rollup(posts, key):
    """{key: (posts, distinct authors)} with a None author counting as one author."""
    groups = {}
    for p in posts:
        k = key(p)
        c, authors = groups.get(k, (0, set()))
        authors.add(p["user_id"])
        groups[k] = (c + 1, authors)
    return {k: (c, len(a)) for k, (c, a) in groups.items()}


def sql_rows(folder, sql, tables):
    """Rows of a DuckDB statement over the named Parquet tables, times read as UTC."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    rel = con.sql(sql)
    return rel.columns, sorted((tuple(utc(v) if isinstance(v, datetime.datetime) else v for v in r)
                                for r in rel.fetchall()), key=repr)
